"""Vector codes against plain search over all entries."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from panelspark.llm import jobs, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def plain_nearest(points, entries):
    away = ((points[:, None] - entries[None]) ** 2).sum(2)
    return away.argmin(1), away.min(1)


@pytest.mark.parametrize("spread", [2, 300, 1 << 24])
def test_search_by_sums_equals_search_over_all(spread):
    draw = np.random.default_rng(spread)
    points, entries = draw.integers(-spread, spread + 1, (700, 5)), draw.integers(-spread, spread + 1, (90, 5))
    entries[40:50] = entries[:10]  # ties go to the lower number
    for mine, plain in zip(vector_codes.nearest_entries(points, entries), plain_nearest(points, entries)):
        assert (mine == plain).all()


def plain_codes(rows, count=256, rounds=4):
    """The same codes by loops over whole tables."""
    kept = sorted((i, [int(np.floor(1024.0 * np.float32(x))) for x in v], label) for i, v, label in rows if v is not None and all(x is not None and np.isfinite(x) for x in v))
    parts = np.array([v for _, v, _ in kept]).reshape(len(kept), 4, -1).transpose(1, 0, 2)
    books = [p[:count].copy() for p in parts]
    for _ in range(rounds):
        for part, book in zip(parts, books):
            near = plain_nearest(part, book)[0]
            for k in set(near):
                book[k] = part[near == k].sum(0) // (near == k).sum()
    found = [plain_nearest(p, b) for p, b in zip(parts, books)]
    code = {row[0]: ("".join(f"{f[0][k]:02x}" for f in found), int(sum(f[1][k] for f in found))) for k, row in enumerate(kept)}
    error = {}
    for i, _, label in kept:
        error[label] = error.get(label, 0) + code[i][1]
    return {i: (*code[i], error[label]) for i, _, label in kept}, hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()


def test_codes_of_odd_vectors_equal_plain_loops(spark, tmp_path):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 0.2) for _ in range(8)], draw.choice([0, 0, 1, None])) for i in range(900)]
    rows[3] = (3, None, 1)
    rows[5] = (5, [None] + [0.1] * 7, 1)
    rows[8] = (8, [float("nan")] + [0.1] * 7, 1)
    rows[9] = (9, [float("inf")] + [0.1] * 7, 1)
    rows[10:200] = [(i, [0.25] * 8, 0) for i in range(10, 200)]
    rows[201] = (201, [0.0] * 8, 0)
    spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(5).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = jobs.vector_code_table(spark, str(tmp_path)).collect()
    codes, digest = plain_codes(rows)
    assert {r.vec_id: (r.code, r.error, r.label_error) for r in got} == codes and len(got) == len(codes)
    assert {r.codebooks_sha256 for r in got} == {digest}


def test_tables_without_usable_vectors_and_other_lengths(spark):
    make = lambda rows: vector_codes.encode_vectors(spark.createDataFrame(rows, VECTORS))
    assert make([])[0].count() == 0
    assert make([(1, None, None, "")])[0].count() == 0
    assert [(r.vec_id, r.code) for r in make([(1, [0.5] * 3, 0, "")])[0].collect()] == [(1, None)]
    coded, _ = make([(1, [0.5] * 4, 0, ""), (1, [0.5] * 4, 0, ""), (2, [0.1] * 8, 0, ""), (3, [], 0, ""), (None, [0.5, 0.5, 0.5, 1e30], None, "")])
    assert sorted((r.vec_id or 0, r.code) for r in coded.collect()) == [(0, [0, 0, 0, 2]), (1, [0] * 4), (1, [0] * 4), (2, None), (3, None)]
