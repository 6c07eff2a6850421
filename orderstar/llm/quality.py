"""Quality rules that clean a text line by line before judging the document.

Each line faces three kinds of rules: punctuation (symbols or repeated marks in
place of sentences, short fragments without an end mark), navigation (menus of
words between separators) and boilerplate (legal and cookie notices). Failing
lines go. A document that loses too much of its text with them is rejected, as
is one that is too short or keeps repeating itself.

Everything is decided within one text, so the job is a single pass without a
shuffle. A null text counts as empty: it has no words and is rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from orderstar.llm.words import Words, owners, per_text, split_words, with_results

#: Notices found on most pages of a site, in lower case.
BOILERPLATE = [
    "all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
    "accept cookies", "uses cookies", "enable javascript", "sign up for our newsletter",
    "subscribe to our newsletter", "click here to", "back to top", "skip to content", "lorem ipsum",
]
SYMBOLS = r"[#*$%&|<>]"
END_MARKS = list(".!?:;…。！？")
#: What may follow an end mark in its line.
CLOSING = "\"'”’»)]"
REPEATED_MARKS = r"[!?*#$%&]{2,}"
SEPARATORS = r"[|»›•·>]"


class Rules(NamedTuple):
    """Limits of the rules; shares are of a line's or a document's words."""

    min_words: int = 50
    max_repeated: float = 0.5
    max_lost: float = 0.5
    max_symbols: float = 0.2
    max_separators: float = 0.2
    fragment_words: int = 5


def repeated_words(text: Words, length: int = 3) -> np.ndarray:
    """For each word, whether it lies in a run of ``length`` words that its text
    holds twice or more."""
    codes = text.words.dictionary_encode().indices.to_numpy().astype(np.uint64)
    covered = np.zeros(len(codes), bool)
    count = len(codes) - length + 1
    if count < 1:
        return covered
    run, values = codes[:count], int(codes.max()) + 1
    distinct = values
    for step in range(1, length):
        if distinct * values >= 1 << 64:  # number the runs so far afresh, so that keys stay exact
            known, run = np.unique(run, return_inverse=True)
            run, distinct = run.astype(np.uint64), len(known)
        run = run * np.uint64(values) + codes[step : step + count]
        distinct *= values
    text_of_word = owners(text.starts)
    inside = np.flatnonzero(text_of_word[:count] == text_of_word[length - 1 :])
    order = inside[np.argsort(run[inside], kind="stable")]  # equal runs of one text lie side by side
    same = (run[order][1:] == run[order][:-1]) & (text_of_word[order][1:] == text_of_word[order][:-1])
    found = np.zeros(count, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    for step in range(length):
        covered[step : step + count] |= found
    return covered


def failing_lines(lines: pa.Array, n_words: np.ndarray, n_symbols: np.ndarray, rules: Rules) -> np.ndarray:
    """Whether each line breaks a punctuation, navigation or boilerplate rule."""
    numbers = lambda counts: counts.to_numpy(zero_copy_only=False)
    trimmed = pc.utf8_rtrim(pc.utf8_rtrim(lines, characters=" \t\r"), characters=CLOSING)
    ended = numbers(pc.is_in(pc.utf8_slice_codeunits(trimmed, -1), value_set=pa.array(END_MARKS)))
    shouted = numbers(pc.count_substring_regex(lines, REPEATED_MARKS))
    separators = numbers(pc.count_substring_regex(lines, SEPARATORS))
    punctuation = (n_symbols > rules.max_symbols * n_words) | (shouted > rules.max_symbols * n_words) | (~ended & (n_words < rules.fragment_words))
    navigation = (separators >= 2) & (separators > rules.max_separators * n_words)
    notices = numbers(pc.match_substring_regex(lines, "(?i)" + "|".join(BOILERPLATE)))
    boilerplate = notices & (n_words < 40)
    return (n_words > 0) & (punctuation | navigation | boilerplate)


RESULTS = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "n_lines_failed long, n_words_lost long, kept boolean"
)


def judge(texts: pa.Array, rules: Rules, cleaned: bool) -> list:
    parts = pc.split_pattern(texts, "\n")
    lines, starts = parts.flatten(), parts.offsets.to_numpy() - parts.offsets[0].as_py()
    in_lines = split_words(lines)
    words = Words(in_lines.starts[starts], in_lines.words)
    n_words, line_words = np.diff(words.starts), np.diff(in_lines.starts)
    symbols = pc.count_substring_regex(lines, SYMBOLS).to_numpy(zero_copy_only=False)

    line_owner, worded = owners(starts), line_words > 0
    codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first = np.unique((line_owner * (len(lines) + 1) + codes)[worded], return_index=True)
    repeats = worded.astype(np.int64)
    repeats[np.flatnonzero(worded)[first]] = 0

    n_repeat = per_text(repeated_words(words), words.starts)
    failed = failing_lines(lines, line_words, symbols, rules)
    lost = per_text(line_words * failed, starts)
    base_failed = (n_words < rules.min_words) | (n_repeat > rules.max_repeated * n_words)
    results = [
        n_words, per_text(pc.utf8_length(words.words).to_numpy(zero_copy_only=False), words.starts), per_text(symbols, starts),
        per_text(repeats, starts), n_repeat, base_failed, per_text(failed, starts), lost,
        ~base_failed & (lost <= rules.max_lost * n_words),
    ]
    if cleaned:
        left = np.concatenate(([0], np.cumsum(~failed)))[starts]
        results.append(pc.binary_join(pa.ListArray.from_arrays(pa.array(left, pa.int32()), lines.filter(pa.array(~failed))), "\n"))
    return results


def judge_documents(docs: DataFrame, rules: Rules = Rules(), text: str = "text", carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Counts and verdict for each row of ``docs``, beside the columns ``carry``."""
    return with_results(docs, lambda texts: judge(texts, rules, False), RESULTS, text, carry)


def clean_documents(docs: DataFrame, rules: Rules = Rules(), text: str = "text") -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of ``docs``."""
    verdict = "lines pass"
    judged = with_results(docs, lambda texts: judge(texts, rules, True)[-2:], f"`{verdict}` boolean, `{text}` string", text, docs.columns)
    return judged.where(f"`{verdict}`").select(*docs.columns)
