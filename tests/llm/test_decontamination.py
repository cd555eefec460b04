import re

import pytest

from gridflow.llm.decontamination import contamination_report, drop_contaminated
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    get_physical_plan,
    prose,
)
from tests.support import collect_multiset, collect_tuples, values

# These questions are synthetic test data.
QUESTION_TEMPLATE = "{0} cycles {2} {4} to work and pays {1} {5}{3} for repairs. How far has {0} gone after {2} trips like that?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Robin", "Sam", 12, "4.50", "km", "$")
SHORT_QUESTION = "Which gas do plants give off?"
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, prose(100, 50)),
    (9, ORIGINAL_QUESTION),
    (4, None),
    (5, ""),
    (6, "1 + 2 = 3, 4 + 5 = 9"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id long, text string")


def get_contamination_results(benchmark, *passages: str) -> list[tuple]:
    texts = [
        f"{prose(seed)} {passage}\n{prose(-seed - 1000)}"
        for seed, passage in enumerate(passages)
    ]
    report_df = contamination_report(
        documents(benchmark.sparkSession, texts), benchmark
    )
    return collect_tuples(report_df.orderBy("doc_id"), "item_id", "reparameterised")


def test_matching_ignores_case_whitespace_and_punctuation(benchmark):
    variants = (
        ORIGINAL_QUESTION,
        ORIGINAL_QUESTION.lower(),
        ORIGINAL_QUESTION.upper(),
        ORIGINAL_QUESTION.replace(" ", " \n").replace(". ", "; "),
    )
    assert get_contamination_results(
        benchmark, *variants, ORIGINAL_QUESTION.title(), SHORT_QUESTION
    ) == [(1, False)] * 5 + [(2, False)]


def test_slot_only_item_matches_only_original_values(benchmark):
    assert get_contamination_results(benchmark, "1+2=3; 4+5=9", "1+2=3; 4+6=10") == [
        (6, False),
        (None, None),
    ]


def test_substituted_numbers_names_and_units_match_only_if_consistent(benchmark):
    consistent = QUESTION_TEMPLATE.format(
        "Émile", "Alex", "seven", "1,200", "miles", "€"
    )
    other_variant = QUESTION_TEMPLATE.format("Kim", "Noor", 3, 3, "metres", "£")
    inconsistent_name = consistent.replace("Émile", "Kim", 1)
    inconsistent_number = consistent.replace("seven", "8", 1)
    merged_names = consistent.replace("Alex", "Émile")
    actual = get_contamination_results(
        benchmark,
        consistent,
        f"{consistent} {other_variant}",
        inconsistent_name,
        inconsistent_number,
        merged_names,
    )
    assert actual == [(1, True)] * 2 + [(None, None)] * 3


def test_excerpts_and_edited_copies_require_thirteen_matching_tokens(benchmark):
    words = prose(100, 50).split()
    with_insertion = " ".join([*words[:10], "and", "so", *words[10:20]])
    passages = (
        " ".join(words[20:33]),
        replace_words(prose(100, 50), 15, 30),
        with_insertion,
        " ".join(words[20:32]),
    )
    assert get_contamination_results(benchmark, *passages) == [(3, False)] * 3 + [
        (None, None)
    ]


def test_number_tables_and_name_lists_do_not_match(benchmark):
    assert (
        get_contamination_results(
            benchmark, "7 + 1 = 8, 2 + 2 = 4 " * 5, "Kim Noor Alex Sam " * 5
        )
        == [(None, None)] * 2
    )


def test_handles_edge_cases_and_empty_input(
    spark, odd_documents, no_documents, benchmark
):
    trailing_passage = " ".join(prose(6, 40_000).split()[-20:])
    items_df = spark.createDataFrame(
        [(None, prose(1)), (1, prose(3)), (1, trailing_passage)], benchmark.schema
    )
    report_df = contamination_report(odd_documents, items_df)
    assert report_df.count() == len(EDGE_CASE_ROWS)
    assert collect_multiset(report_df.where("contaminated"), "doc_id", "coverage") == {
        (None, 1): 1,
        (6, 1): 1,
        (-(2**63), 1): 1,
    }

    clean_df = drop_contaminated(odd_documents, items_df)
    leaked_texts = prose(1), prose(3), prose(6, 40_000)
    assert collect_multiset(clean_df) == {
        row: count
        for row, count in collect_multiset(odd_documents).items()
        if row[1] not in leaked_texts
    }
    assert clean_df.columns == odd_documents.columns
    assert contamination_report(no_documents, benchmark).isEmpty()
    assert not any(
        values(contamination_report(odd_documents, benchmark.limit(0)), "contaminated")
    )


def test_plan_has_no_python_udfs_and_broadcasts_only_the_filter(spark, stored_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    benchmark_df = documents(session, BENCHMARK_ITEMS).withColumnRenamed(
        "doc_id", "item_id"
    )
    report_df = contamination_report(
        documents(session, [ORIGINAL_QUESTION, prose(0)]), benchmark_df
    )
    assert sorted(collect_tuples(report_df, "doc_id", "contaminated")) == [
        (0, True),
        (1, False),
    ]
    plans = "".join([*stored_plans, get_physical_plan(report_df)])
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plans)
    assert re.findall(r"BroadcastHashJoin \[(\w+)", plans) == ["word"]


def test_handles_preamble_shared_by_many_items_and_documents(spark):
    preamble = prose(0, 20)
    benchmark_df = documents(
        spark, [f"{preamble} ask {prose(seed, 10)}" for seed in range(1, 2001)]
    )
    docs_df = documents(
        spark, [f"{prose(-seed, seed % 9)} {preamble}" for seed in range(5000, 15_000)]
    )
    report_df = contamination_report(
        docs_df, benchmark_df.withColumnRenamed("doc_id", "item_id")
    )
    assert collect_multiset(report_df, "n_items", "item_id", "matched_tokens") == {
        (2000, 0, 20): 10_000
    }


def test_matches_very_long_item(spark):
    benchmark_df = documents(spark, [prose(0, 20_000)]).withColumnRenamed(
        "doc_id", "item_id"
    )
    assert get_contamination_results(benchmark_df, prose(0, 20_000), "") == [
        (0, False),
        (None, None),
    ]
