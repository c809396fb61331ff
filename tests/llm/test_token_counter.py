"""Per-word token counts sum to the tokenizer's count for the full text, regardless of word boundaries."""

from hypothesis import given, settings
from hypothesis import strategies as st

from spokeflow.llm import token_counter
from spokeflow.llm.token_counter import TokenCounter
from spokeflow.llm.tokenizer_files import TokenizerFile

FRAGMENTS = [
    *" \n\r\t\x1c\x00\x85\xa0   　'.,<|>1aé©р中😀",
    "s",
    "ll",
    "the",
    "<|endoftext|>",
    "\n\n",
]


def test_counts_match_tokenizer_for_whitespace_contractions_and_special_tokens():
    tokenizer = TokenizerFile().load()
    counter = TokenCounter(tokenizer, by_word=True)

    @settings(max_examples=500, deadline=None, derandomize=True, database=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6
        )
    )
    def assert_counts_match(texts):
        expected = [
            len(tokenizer.encode(text, add_special_tokens=False)) for text in texts
        ]
        assert counter.count([text.encode() for text in texts]).tolist() == expected

    assert_counts_match()


def test_long_and_evicted_words_are_recounted(monkeypatch):
    monkeypatch.setattr(token_counter, "_MEMO_WORDS", 2)
    tokenizer = TokenizerFile().load()
    text = "one two three " + "ab" * 100
    counter = TokenCounter(tokenizer, by_word=True)
    assert [counter.count([text.encode()])[0] for _ in range(3)] == [
        len(tokenizer.encode(text))
    ] * 3
