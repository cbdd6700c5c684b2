"""Token ids, token files and packing: exact round trips."""

import glob
import itertools
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedline.llm.packing import best_fit_decreasing, fewest_bins, pack, token_pieces
from feedline.llm.token_files import Coder, read_token_files, scaled_frequencies, write_token_files
from feedline.llm.tokens import Encoder, encoder, vocabulary

FILES = ("byte_bpe_50k.json", "word_bpe_49k.json")


def whole(name, text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_the_library_gets_few_chunks_at_a_time():
    own = Encoder(vocabulary(FILES[0]))
    tokenizer, sizes = own._tokenizer, []

    class Counted:
        def encode_batch_fast(self, chunks, **options):
            sizes.append(len(chunks))
            return tokenizer.encode_batch_fast(chunks, **options)

    own._tokenizer = Counted()
    text = "".join(f" {i}" for i in range(5000))
    assert own.encode(pa.array([text]))[0].tolist() == whole(FILES[0], text)
    assert max(sizes) <= 1000


@pytest.mark.parametrize("name", FILES)
def test_a_word_is_encoded_once_whatever_mark_follows(name):
    own = Encoder(vocabulary(name))
    tokenizer, given_texts = own._tokenizer, []

    class Noted:
        def encode_batch_fast(self, chunks, **options):
            given_texts.extend(chunks)
            return tokenizer.encode_batch_fast(chunks, **options)

    own._tokenizer = Noted()
    text = "".join(f" unseen{mark}\nlines{mark}" for mark in "#$%&*()-+=/'\"")
    assert own.encode(pa.array([text]))[0].tolist() == whole(name, text)
    assert "".join(given_texts).count("unseen") == "".join(given_texts).count("lines") == 1
    assert sum(" unseen" in given and "\nlines" in given for given in given_texts) == 1  # new words go together


@pytest.mark.parametrize("name", FILES)
def test_chunks_give_the_ids_of_the_whole_text(name, texts):
    tokenizer, own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), encoder(vocabulary(name))

    @settings(max_examples=300, deadline=None)
    @given(st.text(alphabet=st.one_of(st.characters(codec="utf-8"), st.sampled_from(" \n\t\r'st\u00a0\u2003\u0301\u0085Aé1!.,"))),
           st.sampled_from(["", "<|endoftext|>", " <|startoftext|>\n", "a<|endoftext|>b", "<|endoftext|> "]), st.text(" ab'\n"))
    def same(text, special, more):
        batch = [text, None, text + special + more, more]
        ids, starts = own.encode(pa.array(batch, pa.string()))
        assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [
            tokenizer.encode(t or "", add_special_tokens=False).ids for t in batch]

    same()
    ids, starts = own.encode(pa.array(list(texts.values()), pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(starts, starts[1:])] == [whole(name, t) for t in texts.values()]


def test_files_round_trip(spark, documents, texts, nothing, scratch):
    write_token_files(documents, f"{scratch}/t", vocabulary(FILES[0]), end_id=0)
    start = 0
    rows = sorted(read_token_files(spark, f"{scratch}/t").collect())
    assert [r.doc_id for r in rows] == sorted(texts)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert (r.start, ids) == (start, whole(FILES[0], texts[r.doc_id]) + [0])
        start += len(ids)
    write_token_files(nothing, f"{scratch}/none", vocabulary(FILES[0]), end_id=0)
    assert read_token_files(spark, f"{scratch}/none").count() == 0


def test_few_blocks_are_read_at_a_time(spark, scratch):
    # Rows that repeat an id stay together, so that one file has all six blocks. The text is made up for the test.
    rows = spark.range(6).selectExpr("1L AS doc_id", "repeat('a b ', 270000) AS text")
    write_token_files(rows, f"{scratch}/long", vocabulary(FILES[0]), end_id=0)
    files = [pq.ParquetFile(path).metadata for path in glob.glob(f"{scratch}/long/blocks/*.parquet")]
    assert max(file.num_rows for file in files) == 6
    assert max(file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)) <= 4


def test_coder_decodes_from_every_checkpoint():
    ids = np.random.default_rng(0).zipf(1.3, 400_000).clip(max=60_000).astype(np.uint32)
    seen, counts = np.unique(ids, return_counts=True)
    coder = Coder(seen.astype(np.int64), *scaled_frequencies(seen, counts))
    words, states, positions = coder.encode(ids)
    step = -(-len(ids) // len(states)) if len(states) == 1 else 2048 * 64
    parts = [coder.decode(words, s, int(p), min(step, len(ids) - k * step)) for k, (s, p) in enumerate(zip(states, positions))]
    assert len(parts) > 1 and (np.concatenate(parts) == ids).all() and len(words) < 2 * len(ids)


def test_packing_places_every_piece_without_gaps(documents, texts, nothing):
    rows = pack(token_pieces(documents, vocabulary(FILES[1]), end_id=1, length=512), length=512, group_pieces=20).collect()
    got = {(r.doc_id, r.piece): (r.start, r.length) for r in rows}
    lengths = {i: len(whole(FILES[1], t)) + 1 for i, t in texts.items()}
    assert len(rows) == len(got) and got == {
        (i, k): (at, min(512, n - at)) for i, n in lengths.items() for k, at in enumerate(range(0, n, 512))}
    for _, group in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        end = 0
        for r in group:
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert len({r.sequence_id for r in rows}) <= -(-sum(lengths.values()) // 512) + 2
    assert pack(token_pieces(nothing, vocabulary(FILES[1]), end_id=1)).count() == 0


def test_groups_of_loose_sequences_are_packed_together(spark):
    pieces = spark.range(120).selectExpr("id doc_id", "0 piece", "0L start", "1L length", "0L ids_crc32")
    rows = pack(pieces, length=100, group_pieces=50).collect()  # no group fills a sequence by itself
    assert sorted(r.doc_id for r in rows) == list(range(120)) and len({(r.sequence_id, r.offset) for r in rows}) == 120
    assert len({r.sequence_id for r in rows}) == 2


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), min_size=1, max_size=6))
def test_no_packing_beats_the_bound(sizes):
    def fewest(left, rooms):
        if not left:
            return len(rooms)
        tries = [fewest(left[1:], rooms[:i] + [r - left[0]] + rooms[i + 1:]) for i, r in enumerate(rooms) if r >= left[0]]
        return min([*tries, fewest(left[1:], [*rooms, 12 - left[0]])])

    lengths = np.array(sizes)
    assert fewest_bins(lengths, 12) <= fewest(sizes, []) <= best_fit_decreasing(lengths, 12)[2]
