"""Side checklist: saved states, toggles and the streamed equivalent."""

import os

from builders import write_tables
from helpers import rows
from gated_progress.plans import checklist

GROUPS = [(1, "One", ["Alpha", "Beta"]), (2, "Two", ["Beta", "Gamma"])]


def test_status_reads_only_json_true(spark, scratch):
    # Made up for the test: a string "true", an unreadable state, a null state and an array.
    states = [(1, '{"Alpha": true, "Beta": "true", "Old item": true}'), (2, "{bad"), (3, None), (4, '["Alpha"]')]
    loc = write_tables(spark, scratch, plan_owners=[(1,), (2,), (3,), (4,), (5,)], side_checklist=GROUPS, checklist_states=states)
    got = checklist.checklist_status(spark, loc)
    assert got.count() == 5 * 4
    assert rows(got.filter("checked"), ["owner_id", "item"]) == [(1, "Alpha")]
    stats = {r.item: (r.checked_owners, r.owners) for r in checklist.checklist_item_stats(spark, loc).collect()}
    assert stats == {"Alpha": (1, 5), "Beta": (0, 5), "Gamma": (0, 5)}


def test_toggles_last_wins_and_false_is_kept(spark, scratch):
    # Made up for the test: a non-boolean value, an unreadable state and a repeated toggle.
    states = [(1, '{"Alpha": true, "Beta": true, "Keep": false, "Drop": 3}'), (2, "undefined")]
    toggles = [(1, 5, "Alpha", False), (1, 3, "Alpha", True), (1, 5, "Alpha", False), (2, 1, "beta ", True), (3, 1, "Gamma", True)]
    loc = write_tables(spark, scratch, checklist_states=states, checklist_toggles=toggles)
    got = rows(checklist.update_checklist_states(spark, loc, output=f"{scratch}/out"))
    assert got == sorted([(1, "Alpha", False), (1, "Beta", True), (1, "Keep", False), (2, "beta ", True), (3, "Gamma", True)], key=repr)
