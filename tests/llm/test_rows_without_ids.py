"""Benchmark items and documents that have no id."""

from __future__ import annotations

from featurelake.llm import decontaminate


def test_items_are_found_without_ids(spark):
    items = ["alpha beta gamma delta epsilon zeta eta theta", "one two three four five six seven eight nine"]
    benchmark = spark.createDataFrame([(None, items[0]), (4, items[1]), (None, None)], "item_id long, text string")
    texts = [(None, f"so {items[0]} it goes"), (None, items[1]), (None, "nothing of the kind stands in this text"), (7, items[0]),
             (8, items[0]), (None, None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    rows = decontaminate.find_benchmark_items(docs, benchmark).collect()
    assert sorted((str(r.doc_id), str(r.item_id), r.first_word) for r in rows) == [
        ("7", "None", 0), ("8", "None", 0), ("None", "4", 0), ("None", "None", 1)]
    assert sorted(map(str, decontaminate.drop_contaminated(docs, benchmark).collect())) == sorted(
        map(str, docs.filter("text is null or text like 'nothing%'").collect()))
