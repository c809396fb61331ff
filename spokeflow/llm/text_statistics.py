"""Per-text counts and the derived rates used as features by the quality rules."""

import string

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.llm.arrays import first_occurrence_indices, duplicate_mask
from spokeflow.llm.batches import map_texts_to_struct
from spokeflow.llm.words import WHITE_SPACE, Words

REPEAT_WINDOW_SIZE = 8

# The byte values counted for each field. A UTF-8 code point has exactly one byte outside 0x80 to 0xBF.
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte
        for byte in range(256)
        if byte not in WHITE_SPACE and not 0x80 <= byte <= 0xBF
    ),
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_sentence_marks": b".!?",
}
COUNT_FIELDS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_distinct_words",
    "n_repeat_words",
)

# Maps each rate to its (numerator, denominator) count fields.
_RATE_DEFINITIONS = {
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "marks_per_word": ("n_sentence_marks", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
}


def _compute_counts(texts: list[bytes]) -> dict[str, np.ndarray]:
    words = Words(texts)
    hashes = words.hashes()
    ngrams, starts = words.ngrams(hashes, REPEAT_WINDOW_SIZE)
    repeat_starts = starts[
        duplicate_mask(first_occurrence_indices(words.text_of[starts], ngrams))
    ]
    in_repeat = np.zeros(len(hashes), bool)
    for offset in range(REPEAT_WINDOW_SIZE):
        in_repeat[repeat_starts + offset] = True
    lines_by_text = [list(filter(bytes.strip, text.split(b"\n"))) for text in texts]
    counts = {
        "n_words": words.counts,
        "n_lines": [len(lines) for lines in lines_by_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_text],
        "n_distinct_words": words.count_by_text(
            first_occurrence_indices(words.text_of, hashes) == np.arange(len(hashes))
        ),
        "n_repeat_words": words.count_by_text(in_repeat),
    }
    for name, byte_values in _COUNTED_BYTES.items():
        counts[name] = [
            len(text) - len(text.translate(None, byte_values)) for text in texts
        ]
    return {name: np.asarray(counts[name], np.int64) for name in COUNT_FIELDS}


def text_counts() -> Column:
    """Return a struct of ``COUNT_FIELDS`` for the ``text`` column. All counts are 0 for null text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank lines
    are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words`` counts words in
    any 8-gram that occurs more than once in the text, including its first occurrence.
    """
    return map_texts_to_struct(
        _compute_counts, ", ".join(f"{name} bigint" for name in COUNT_FIELDS)
    )


def text_rates(counts: Column) -> dict[str, Column]:
    """Return the word count and the rates derived from a counts struct. A rate is 0 if its denominator is 0."""
    rates = {
        name: counts[numerator] / F.greatest(counts[denominator], F.lit(1))
        for name, (numerator, denominator) in _RATE_DEFINITIONS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **rates}
