"""Field boundaries found from lines alone.  The short lines are made up for this test."""

import numpy as np

from feedlake.functions.splitting import count_signs, split_columns
from feedlake.operators.layouts import layout_fields
from feedlake.operators.profiling import infer_fields
from feedlake.plans import queries as q
from feedlake.plans.feed import FeedJob


def test_boundaries_of_known_layouts(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/sf0.01")
    known = {}
    for row in layout_fields(job.tables.layouts).collect():
        known.setdefault(row.layout_id, set()).add(row.position)
    of_delivery = {r.delivery_id: r.layout_id for r in job.usable.collect()}
    found = {d: set() for d in of_delivery}
    for row in infer_fields(job.lines.select("delivery_id", "value")).collect():
        found[row.delivery_id].add(row.position)
    right = sum(len(found[d] & known[layout]) for d, layout in of_delivery.items() if found[d])
    assert right >= 0.9 * sum(len(known[layout]) for d, layout in of_delivery.items() if found[d])
    assert right >= 0.9 * sum(map(len, found.values()))


def test_the_closest_layout_has_the_same_record(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    found = q.layout_inference(spark, folder).select("delivery_id", "closest_layout_id", "match_score").distinct().collect()
    assert found and all(r.closest_layout_id is not None and r.match_score > 0.5 for r in found)
    assert len(found) == len({r.delivery_id for r in found})


def test_fields_of_small_samples():
    split = lambda lines: split_columns(*count_signs(lines), len(lines))
    assert split([]) == [] and split(["", "   "]) == []
    lines = ["ab   17 2024-01-022023-12-31", "abcd 5  2024-11-122023-02-28", "x    9432024-05-302022-02-01"]
    assert split(lines) == [(0, 5), (5, 3), (8, 10), (18, 10)]
    signs, starts = count_signs(["é 1", "a"])
    assert signs.sum() == 6 and signs[0, 128] == 1 and np.array_equal(starts, [[0, 0, 1], [0, 0, 0]])
