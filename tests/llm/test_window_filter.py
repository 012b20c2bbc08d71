import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm.texts import TokenizedTexts
from duebook.llm.window_filter import WindowFilter
from tests.llm.support import EDGE_CASE_TEXTS, random_text

TEXTS = st.lists(st.sampled_from("abc"), max_size=8).map(" ".join)


def make_words(texts) -> TokenizedTexts:
    return TokenizedTexts.of(pa.array(texts, pa.string()))


def suspects(items: dict[str, int], texts: list, filter_size: int) -> list[bool]:
    window_filter = WindowFilter.empty(filter_size)
    window_filter.add(make_words(list(items)), np.array(list(items.values()), np.int64))
    return window_filter.suspects(make_words(texts)).tolist()


def word_ngrams(text: str, n: int) -> set[tuple]:
    return set(zip(*(text.split()[start:] for start in range(n))))


@settings(deadline=None, database=None)
@given(
    st.dictionaries(TEXTS, st.integers(1, 5), max_size=4), st.lists(TEXTS, max_size=6)
)
def test_no_false_negatives_even_when_filter_is_saturated(items, texts):
    expected = [
        any(word_ngrams(item, n) & word_ngrams(text, n) for item, n in items.items())
        for text in texts
    ]
    assert suspects(items, texts, 4096) == expected
    assert all(
        flagged >= has_match
        for flagged, has_match in zip(suspects(items, texts, 1), expected)
    )


def test_few_false_positives_when_filter_is_sized_to_items():
    items = {random_text(seed, 60): 10 for seed in range(300)}
    texts = [*EDGE_CASE_TEXTS, *(random_text(seed, 1000) for seed in range(1000, 1200))]
    assert sum(suspects(items, texts, sum(map(len, items)))) <= 2
