from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.texts import TokenizedTexts, iter_chunks
from tests.llm.support import spaced_words

TEXTS = st.lists(
    st.none() | st.text("aB É\t\n\x0b\x1c\u00a0.🙂", max_size=12), max_size=8
)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_tokenizes_on_ascii_whitespace(texts):
    tokenized = TokenizedTexts.of(pa.array(["skipped", *texts], pa.string())[1:])
    vocabulary, token_ids = tokenized.numbered()
    tokens = [vocabulary[token_id].decode().removesuffix(" ") for token_id in token_ids]
    assert [tokens[start:end] for start, end in pairwise(tokenized.bounds)] == list(
        map(spaced_words, texts)
    )


@settings(database=None, deadline=None)
@given(TEXTS)
def test_chunks_cover_every_text_once_with_bounded_size(texts):
    chunks = [
        texts[chunk_slice]
        for chunk_slice in iter_chunks(pa.array(texts, pa.string()), size=10)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        sum(len((text or "").encode()) for text in chunk[1:]) <= 10 for chunk in chunks
    )
