"""Names that are mentioned again, in another form or without a form of address."""

from __future__ import annotations

import re

from featurelake.llm import surrogates


def test_one_person_keeps_one_name(spark):
    # invented people
    texts = ["Mr Bell called. Bell said that BELL's bell rang at bell@example.org. Bellamy and B. left.",
             "Petrova wrote. Mrs Anna Petrova met Mrs Petrova; Anna Petrova and Anna agreed.",
             "Ms Maria Petrova came.", "The Bell Tower", *[f"Miss {chr(65 + k)}{chr(97 + j)}na Petrova" for k in range(8) for j in range(5)]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in surrogates.replace_entities(docs, "test key").collect()}
    new = [rows[k].text for k in range(len(texts))]
    bell, again, loud = re.fullmatch(r"Mr (\w+) called\. (\w+) said that (\w+)'s bell rang at \S+@example\.org\. Bellamy and B\. left\.",
                                     new[0]).groups()
    assert bell == again == loud.title() != "Bell" and loud.isupper() and rows[0].n_entities == 4
    last, first, *others = re.fullmatch(r"(\S+) wrote\. Mrs (\S+) (\S+) met Mrs (\S+); (\S+) (\S+) and (\S+) agreed\.", new[1]).groups()
    assert others == [last, last, first, last, first] and last != "Petrova" and first != "Anna" and rows[1].n_entities == 5
    assert new[2].split()[2] == last and new[3] == texts[3]
    # different first names stay different beside one last name
    assert len({first, *(t.split()[1] for t in [new[2], *new[4:]])}) == 42 and all(t.endswith(last) for t in new[4:])
