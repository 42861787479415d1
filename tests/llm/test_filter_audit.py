"""The filter audit against counting every document at every step."""

from __future__ import annotations

import random
from collections import Counter
from itertools import permutations

import numpy as np

from attendflow.llm import filter_audit


def counted(rows, names):
    """Expected rows; each of ``rows`` is a part, the set of failed filters, good and toxic."""
    found = {}
    for part in {row[0] or "" for row in rows}:
        own = [row for row in rows if (row[0] or "") == part]
        shapley = Counter()
        for order in permutations(names):
            gone = set()
            for step, name in enumerate(order, 1):
                failing = [i for i, row in enumerate(own) if name in row[1]]
                removed = [i for i in failing if i not in gone]
                gone.update(removed)
                shapley[name] += len(removed)
                found[part, "".join(order), step] = [
                    len(own) - len(gone),
                    len(removed),
                    len(failing) - len(removed),
                    sum(own[i][1] == {name} for i in failing),
                    sum(own[i][2] is True for i in removed),
                    sum(own[i][3] is True for i in removed),
                ]
        for (p, order, step), row in found.items():
            if p == part:
                row.append(shapley[order[step - 1]])
    return {key: tuple(row) for key, row in found.items()}


def test_equals_counting_every_document(spark):
    r = random.Random(4)
    rows = [
        (r.choice(["a", "b", None, ""]), {c for c in "XYZ" if r.random() < 0.4}, r.choice([True, False, None]), r.choice([True, None]))
        for _ in range(300)
    ]
    rows += [("whole", set(), True, None)] * 3
    bits = [(part, i // 2 or None, sum(1 << "XYZ".index(c) for c in fails), good, toxic, 1) for i, (part, fails, good, toxic) in enumerate(rows)]
    table = spark.createDataFrame(bits, "part string, doc_id bigint, fails int, good boolean, toxic boolean, kept int")
    found = {tuple(row)[:3]: tuple(row)[3:] for row in filter_audit.audit_filters(table, "XYZ").collect()}
    assert found == counted(rows, "XYZ")
    assert filter_audit.audit_filters(table.limit(0), "XYZ").count() == 0


def test_merges_of_sorted_lists():
    r = random.Random(5)
    for _ in range(200):
        a, b = (np.array(sorted(r.sample(range(60), r.randint(0, 40))), np.int64) for _ in range(2))
        assert filter_audit.union(a, b).tolist() == sorted({*a, *b})
        assert filter_audit.difference(a, b).tolist() == sorted({*a} - {*b})
        assert filter_audit.common(a, b) == len({*a} & {*b})


def test_text_filters(spark, odd_docs, no_docs):
    full = " ".join(f"word{i}" for i in range(200))
    texts = [full, full + " $", "A" * 60 + " " + full, "la " * 400, full, None, ""]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    labels = spark.createDataFrame([(0, 1, 0), (0, 1, 0), (3, 0, 1)], "doc_id bigint, quality int, toxic int")
    found = {r.doc_id: r for r in filter_audit.failed_filters(docs, labels).collect()}
    assert {i: r.fails for i, r in found.items()} == {0: 0, 1: 8, 2: 4, 3: 2, 4: 16, 5: 1, 6: 17}
    assert found[0].good and found[3].toxic and found[1].good is None
    assert filter_audit.failed_filters(odd_docs, labels).count() == odd_docs.count()
    assert filter_audit.failed_filters(no_docs, labels).count() == 0
