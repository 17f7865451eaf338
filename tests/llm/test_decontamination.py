"""Tests for detecting verbatim and reparameterised benchmark items. All questions are synthetic."""

from tests.llm.support import (
    collect_by_id,
    make_documents_df,
    prose,
    read_rows,
    with_clashing_columns,
)
from tests.support import session_setting
from tickloom.llm.decontamination import summarize_contamination, drop_contaminated
from tickloom.llm.queries import contaminated_documents
from tickloom.operators.joins import BROADCAST_SETTING

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and {} walks {} {} to the river. "
    "How much farther than {} does {} walk?"
)
BENCHMARK_ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", 3, "miles", "Ann", 5, "miles", "Tom", "Ann")),
    (2, "name the longest river on earth"),
    (3, prose("item", 60)),
    (4, "1 1 2 3 5 8, 13, 21, 34, 55, 89, 144, 233, 377, 610, 987"),
    (5, "yes or no"),
    (6, None),
    (7, ""),
]


def make_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return with_clashing_columns(
        spark.createDataFrame(items * 2, "item_id long, text string")
    )


def test_distinguishes_contaminated_from_clean_documents(spark):
    original = BENCHMARK_ITEMS[0][1]
    words = BENCHMARK_ITEMS[2][1].split()
    clean = ([], False)
    cases = {
        original: ([1], False),
        original.upper().replace(" ", ",\n"): ([1], False),
        original.title(): ([1], False),
        QUESTION_TEMPLATE.format(
            "Mo Li", "1,200.5", "km", "Éric", "twenty-five", "km", "Mo Li", "Éric"
        ): (
            [1],
            True,
        ),
        QUESTION_TEMPLATE.format("Bo", 7, "km", "Cy", 7, "hours", "Di", "Ed"): clean,
        "Name the longest river on Earth!": ([2], False),
        "name the longest river on mars": clean,
        " ".join(words[20:33]): ([3], False),
        " ".join(words[20:32]): clean,
        " ".join([*words[:10], "inserted", *words[10:20]]): ([3], False),
        BENCHMARK_ITEMS[3][1]: ([4], False),
        ", ".join(map(str, range(40))): clean,
        "yes or no": clean,
        f"{BENCHMARK_ITEMS[2][1]} {original}": ([1, 3], False),
    }
    docs_df = make_documents_df(
        spark, [f"{prose(0, 40)}. {text} {prose(1, 40)}" for text in cases]
    )
    actual = collect_by_id(summarize_contamination(docs_df, make_benchmark_df(spark)))
    assert {
        t: (actual[i].item_ids, actual[i].reparameterised) for i, t in enumerate(cases)
    } == cases
    assert (actual[0].coverage, actual[7].coverage, actual[8].coverage) == (
        1,
        13 / 60,
        0,
    )


def test_alignment_extends_across_slot_heavy_windows(spark):
    template = "{} has {} kg, {} has {} kg, {} has {} kg. Who has most?"
    items = [(1, template.format("Tom", 3, "Ann", 5, "Bob", 7))]
    items += [(2, prose("list", 13) + " 1, 1, 1, 1, 1, 2, 3, 4, 5, 6")]
    cases = {
        template.format("Eva", 4, "Max", 6, "Ida", 9): ([1], True),
        template.format("Eva", 4, "Eva", 4, "Eva", 4): ([], False),
        "Eva has 4 kg, Max has 6 kg, Ida has 9 kg. That is all.": ([], False),
        prose("list", 13) + " 1," * 10: ([2], False),
    }
    docs_df = make_documents_df(
        spark, [f"{prose(0, 40)}. {text} {prose(1, 40)}" for text in cases]
    )
    actual = collect_by_id(
        summarize_contamination(docs_df, make_benchmark_df(spark, items))
    )
    assert {
        t: (actual[i].item_ids, actual[i].reparameterised) for i, t in enumerate(cases)
    } == cases
    assert actual[0].coverage == 1


def test_detects_items_with_few_tokens_but_many_characters(spark):
    numbers = "17 4 92 33 8 61 25 70 12 49 86 3"
    chinese = "世界上最长的河流是哪一条，它流经哪些国家"
    thai = "แม่น้ำสายใดยาวที่สุดในโลก"
    texts = [
        f"Sort these: {numbers}",
        chinese,
        thai,
        "Define electroencephalography",
        "你好",
        "a b",
    ]
    cases = {
        f"Sort these: {numbers}": [0],
        f"sort these {numbers.replace(' ', ', ')}": [0],
        f"Sort these: {numbers} 3 4 8": [0],
        "Sort these: 5 1 3": [],
        f"请问{chinese}呢": [1],
        "世界上最长的桥在哪里": [],
        f"ถามว่า{thai}ครับ": [2],
        "DEFINE: electroencephalography.": [3],
        "Define photosynthesis": [],
        "你好 a b": [],
    }
    docs_df = make_documents_df(
        spark, [f"{prose(0, 40)}. {text} {prose(1, 40)}" for text in cases]
    )
    actual = collect_by_id(
        summarize_contamination(
            docs_df, make_benchmark_df(spark, list(enumerate(texts)))
        )
    )
    assert {text: actual[i].item_ids for i, text in enumerate(cases)} == cases


def test_handles_edge_case_documents_with_broadcast_disabled(spark):
    words = BENCHMARK_ITEMS[2][1].split()
    texts = [None, "", " ".join(words[:10]), " ".join(words[10:20])]
    texts += [
        prose(2, 250_000) + " " + BENCHMARK_ITEMS[2][1],
        *[BENCHMARK_ITEMS[0][1]] * 200,
    ]
    docs_df = make_documents_df(spark, texts, tasks=1)
    with session_setting(spark, BROADCAST_SETTING, "0"):
        actual = collect_by_id(
            drop_contaminated(docs_df.union(docs_df), make_benchmark_df(spark))
        )
    assert actual == collect_by_id(docs_df.filter("doc_id < 4"))


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            make_documents_df(spark, ["a b c"]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, sample_corpus):
    items = read_rows(sample_corpus, "benchmark")
    actual = collect_by_id(contaminated_documents(spark, sample_corpus))
    clean_doc_flags = []
    for row in read_rows(sample_corpus, "documents"):
        expected_ids = {
            item["item_id"] for item in items if item["text"] in row["text"]
        }
        assert expected_ids <= set(actual[row["doc_id"]].item_ids)
        clean_doc_flags += [actual[row["doc_id"]].contaminated] * (not expected_ids)
    assert sum(clean_doc_flags) <= 0.002 * len(clean_doc_flags) and len(
        clean_doc_flags
    ) < len(actual)
