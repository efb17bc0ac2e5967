"""Tests for line, paragraph and passage deduplication, checked against a single-pass reference implementation."""

import re
from itertools import groupby, pairwise

import pyarrow as pa
from pyspark.sql import functions as F

from loopledger.llm.corpus import select_key_and_text, read_corpus
from loopledger.llm.jobs import texts_without_repeats
from loopledger.llm.line_dedup import DedupRule, deduplicate_text_units
from loopledger.llm.words import Words
from tests.llm.corpora import alphanumeric_words, make_documents_df, generate_text
from tests.support import assert_rows_equal, collect_sorted_tuples


def find_boundaries(text, *patterns):
    return sorted(
        {
            0,
            len(text),
            *[
                match.end()
                for pattern in patterns
                for match in re.finditer(pattern, text)
            ],
        }
    )


def find_piece_boundaries(text):
    boundaries = set(
        sentence_boundaries := find_boundaries(text, "[.!?] ", "\n", "(?=\n)")
    )
    for start, end in pairwise(sentence_boundaries):
        word_offsets = [
            start + word.start()
            for word in re.finditer(r"[^\x00-/:-@\[-`{-\x7F]+", text[start:end])
        ]
        hashed_words = list(
            zip(Words.of(pa.array([text[start:end]])).hashes() % 2**16, word_offsets)
        )
        boundaries |= {
            min(hashed_words[i : i + 15])[1] for i in range(len(hashed_words) - 14)
        }
    return sorted(boundaries)


def iter_dedup_units(text, boundaries, seen):
    for start, end in pairwise(boundaries):
        if words := tuple(alphanumeric_words(text[start:end].lower())):
            yield start, end, len(words), words in seen
            seen.add(words)


def brute_force(text, seen_lines, seen_sentences):
    lines = iter_dedup_units(text, find_boundaries(text, "\n"), seen_lines)
    removed_spans = [
        (start, end)
        for start, end, num_words, is_duplicate in lines
        if is_duplicate and num_words >= 3
    ]
    for is_duplicate, run in groupby(
        iter_dedup_units(text, find_piece_boundaries(text), seen_sentences),
        key=lambda unit: unit[3],
    ):
        run = list(run)
        if is_duplicate and sum(unit[2] for unit in run) >= 20:
            removed_spans.append((run[0][0], run[-1][1]))
    mask = bytearray(b"-" * len(text))
    for start, end in removed_spans:
        mask[start:end] = b"x" * (end - start)
    return {
        "text": "".join(char for char, flag in zip(text, mask.decode()) if flag == "-"),
        "removed_chars": mask.count(b"x"),
        "removed": ",".join(
            "{}:{}".format(*match.span()) for match in re.finditer(b"x+", mask)
        ),
    }


def test_matches_single_pass_reference_in_rank_order(spark, corpus):
    rows = select_key_and_text(read_corpus(spark, corpus)).orderBy("key").collect()
    seen = set(), set()
    expected = {key: brute_force(text, *seen) for key, text in dict(rows).items()}
    assert_rows_equal(
        texts_without_repeats(spark, corpus),
        [{"doc_id": key.doc_id, **expected[key]} for key, _ in rows],
    )


def test_deduplicates_normalized_lines_and_reports_original_offsets(spark):
    rows = [
        (2, "😀 first\nÜber  ALLES, hinweg!\nyes\nlast words here"),
        (1, "yes\nüber alles hinweg\nüber alles hinweg"),
    ]
    assert collect_sorted_tuples(
        deduplicate_text_units(make_documents_df(spark, rows))
    ) == [
        (1, "yes\nüber alles hinweg\n", 17, [(22, 39)]),
        (2, "😀 first\nyes\nlast words here", 21, [(8, 29)]),
    ]


def test_removes_duplicate_passage_within_line_but_keeps_single_sentence(spark):
    passage = generate_text(0, 56)
    unique_texts = [generate_text(seed, 16) for seed in range(1, 7)]
    rows = [
        (1, f"{unique_texts[0]} {passage} {unique_texts[1]}"),
        (2, f"{unique_texts[2]} {passage} {unique_texts[3]}"),
        (3, f"{unique_texts[4]} {generate_text(0, 8)} x"),
    ]
    assert collect_sorted_tuples(
        deduplicate_text_units(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [
        rows[0],
        (2, f"{unique_texts[2]} {unique_texts[3]}"),
        rows[2],
    ]


def test_detects_fifty_word_duplicate_without_punctuation(spark):
    def make_unpunctuated_text(*seeds):
        return " ".join(generate_text(seed, 50) for seed in seeds).replace(".", "")

    rows = [
        (doc_id, make_unpunctuated_text(1000 + doc_id, doc_id % 100, 2000 + doc_id))
        for doc_id in range(200)
    ]
    results = collect_sorted_tuples(
        deduplicate_text_units(make_documents_df(spark, rows)),
        "doc_id",
        "text",
        "removed",
    )
    for doc_id, text, removed_spans in results:
        assert len(removed_spans) == (doc_id >= 100)
        assert text.startswith(make_unpunctuated_text(1000 + doc_id)) and text.endswith(
            make_unpunctuated_text(2000 + doc_id)
        )


def test_deduplicates_whole_paragraphs_and_keeps_top_ranked_copy(spark):
    rows = [
        (1, "a b\nc d\n\nown text here", None),
        (2, "a b c\nd\n\nmore", "2"),
        (3, "a b c d\ne", "1"),
    ]
    result_df = deduplicate_text_units(
        make_documents_df(spark, rows), DedupRule(paragraphs=True), rank=F.col("source")
    )
    assert collect_sorted_tuples(result_df, "doc_id", "text") == [
        (1, "own text here"),
        rows[1][:2],
        rows[2][:2],
    ]


def test_keeps_one_copy_of_line_shared_by_all_documents(spark, as_if_large):
    documents_df = spark.range(5000, numPartitions=7).selectExpr(
        "id AS doc_id", "'accept all cookies\n' || id AS text"
    )
    assert collect_sorted_tuples(
        deduplicate_text_units(documents_df).filter("text != string(doc_id)"), "doc_id"
    ) == [(0,)]
