import pytest
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.repeated_units import UnitConfig, deduplicate_units
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text
from tests.support import collect_sorted

REPEATED_LINE = "Prices may change without any notice."
FOOTER = "All rights reserved."


def collect_cleaned_texts(spark, texts: list[str], **options) -> list[str]:
    cleaned_df = deduplicate_units(
        documents(spark, enumerate(texts)), UnitConfig(**options)
    )
    return [text for _, text in collect_sorted(cleaned_df, "doc_id text")]


def test_keeps_first_occurrence_of_line_and_records_removed_offsets(spark):
    variant = "- PRICES may change, without  any notice!"
    texts = [
        f"Yes.\n{REPEATED_LINE}\n{REPEATED_LINE}\nEnd",
        f"Yes é🙂.\n{variant}\r\n\nYes.",
    ]
    rows = (
        deduplicate_units(documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in rows] == [
        f"Yes.\n{REPEATED_LINE}\nEnd",
        "Yes é🙂.\nYes.",
    ]
    assert [row.removed for row in rows] == [[(43, 81)], [(8, 8 + len(variant) + 3)]]


def test_keeps_only_first_occurrence_of_frequent_short_footer(spark):
    bodies = [f"{random_text(seed, 8)}\n" for seed in range(300)]
    texts = [
        f"{FOOTER}\n{bodies[0]}{FOOTER.upper()}",
        *(body + FOOTER for body in bodies[1:]),
    ]
    assert collect_cleaned_texts(spark, texts) == [
        f"{FOOTER}\n{bodies[0]}",
        *bodies[1:],
    ]


@pytest.mark.parametrize("kind", ["line", "paragraph"])
def test_deduplicates_short_units_at_document_frequency_threshold(spark, kind):
    texts = ["Home\n\n* * *\n\nYes."] * 4 + ["Home\n\n* * *\n\n---"]
    assert collect_cleaned_texts(spark, texts, kind=kind) == [
        texts[0],
        "Yes.",
        "Yes.",
        "Yes.",
        "---",
    ]
    assert collect_cleaned_texts(spark, texts, kind=kind, least_documents=2) == [
        texts[0],
        "",
        "",
        "",
        "---",
    ]


def test_document_frequency_ignores_duplicate_rows_and_repeated_short_lines(spark):
    rows = [(0, "Yes.\n" * 6), (1, "Yes.")]
    assert (
        collect_sorted(deduplicate_units(documents(spark, rows * 6)), "doc_id text")
        == rows
    )


def test_ranks_documents_by_custom_column(spark):
    docs_df = documents(spark, enumerate([REPEATED_LINE] * 3))
    ranked_df = docs_df.withColumn("age", F.when(F.col("doc_id") > 0, -F.col("doc_id")))
    assert collect_sorted(deduplicate_units(ranked_df, rank="age"), "doc_id text") == [
        (0, ""),
        (1, ""),
        (2, REPEATED_LINE),
    ]


def test_paragraph_mode_removes_only_whole_paragraphs(spark):
    texts = [f"{REPEATED_LINE}\nOne.", f"{REPEATED_LINE}\nTwo.\n\n{REPEATED_LINE} One."]
    assert collect_cleaned_texts(spark, texts, kind="paragraph") == [
        texts[0],
        f"{REPEATED_LINE}\nTwo.\n\n",
    ]


def test_deduplicates_long_passages_within_lines_and_preserves_surrounding_text(spark):
    def make_context(passage_id: int, copy_id: int) -> tuple[str, str]:
        return random_text(1000 * copy_id + passage_id, passage_id % 40), random_text(
            5000 * copy_id + passage_id, 30
        )

    cases = [(passage_id, copy_id) for copy_id in (1, 2) for passage_id in range(100)]
    texts = [
        f" {random_text(passage_id, 50)} ".join(make_context(passage_id, copy_id))
        for passage_id, copy_id in cases
    ]
    cleaned_texts = collect_cleaned_texts(spark, texts)
    assert (
        cleaned_texts[:100] == texts[:100]
        and collect_cleaned_texts(spark, texts, passage_words=None) == texts
    )
    for case, text, cleaned_text in list(zip(cases, texts, cleaned_texts))[100:]:
        assert cleaned_text.startswith(
            make_context(*case)[0]
        ) and cleaned_text.endswith(make_context(*case)[1])
        assert len(text.split()) - len(cleaned_text.split()) >= 25


def test_passage_count_excludes_short_lines(spark):
    texts = [
        f"{REPEATED_LINE}\nOne.\n{random_text(1, 30)}",
        f"{REPEATED_LINE}\nTwo.\n{random_text(1, 30)}",
        REPEATED_LINE,
    ]
    cleaned_df = deduplicate_units(documents(spark, enumerate(texts)))
    assert collect_sorted(cleaned_df, "doc_id removed_chars n_passages") == [
        (0, 0, 0),
        (1, 217, 1),
        (2, 37, 0),
    ]


def test_keeps_only_first_passage_of_single_repeated_word(spark):
    assert collect_cleaned_texts(spark, ["ha " * 5000]) == ["ha " * 25]


def test_preserves_edge_case_rows_except_later_duplicates(odd, nothing):
    expected = {
        (doc_id, "" if doc_id == 2 else text) for doc_id, text, *_ in EDGE_CASE_ROWS
    }
    rows = collect_sorted(deduplicate_units(odd), "doc_id text")
    assert set(rows) == expected and len(rows) == len(expected)
    assert deduplicate_units(nothing).isEmpty()
    assert collect_sorted(deduplicate_units(odd.filter("text IS NULL"))) == [
        (None, None, [], 0, 0)
    ]


def test_config_rejects_unknown_unit_kind():
    with pytest.raises(ValueError, match="kind"):
        UnitConfig(kind="page")


def test_job_removes_exactly_the_reported_spans_and_deduplicates_long_lines(
    spark, shared
):
    originals = dict(
        queries.table(spark, shared, "documents").select("doc_id", "text").collect()
    )
    seen = set()
    for row in queries.deduplicated_texts(spark, shared).orderBy("doc_id").collect():
        text = original = originals.pop(row.doc_id)
        for start, end in reversed(row.removed):
            text = text[:start] + text[end:]
        assert (row.text, row.removed_chars) == (text, len(original) - len(text))
        long_lines = {
            line
            for line in original.split("\n")
            if len(line.replace("|", "").split()) >= 5
        }
        assert not seen & long_lines & set(text.split("\n"))
        seen |= long_lines
    assert not originals
