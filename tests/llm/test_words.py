import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from fitwright.llm.words import slice_batches, split_words
from tests.llm.corpus import words_of


@given(st.lists(st.none() | st.text("ab\x00é😀 \n ", max_size=60)), st.integers(0, 2))
def test_words_and_keys_match_reference_split(texts, offset):
    words = split_words(pa.array(texts, pa.string())[offset:])
    expected = [words_of(text) for text in texts[offset:]]
    flat_words = [word for doc_words in expected for word in doc_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == flat_words
    assert (
        len(set(flat_words))
        == len(set(words.keys()))
        == len(set(zip(flat_words, words.keys())))
    )


def test_long_word_keys_depend_on_every_byte_and_chunk_order():
    long_words = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    long_words += ["0" * 8 + "1" * 8 + "2" * 8, "0" * 8 + "2" * 8 + "1" * 8]
    assert len(set(split_words(pa.array(long_words)).keys())) == len(long_words)


def test_slice_batches_splits_large_batches_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["a" * 40, None, "b" * 500, "", "c" * 40, "d" * 40, "e" * 40]}
    )
    slices = list(slice_batches([batch, batch.slice(0, 0)], 100))
    assert pa.Table.from_batches(slices) == pa.Table.from_batches([batch])
    assert 1 < len(slices) < len(batch)
