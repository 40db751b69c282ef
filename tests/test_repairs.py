from tests.comparison import assert_same_rows
from tests.messy_tables import write_tables
from wagecurve.queries.audits import levels_to_reattach

ID_CHANGE_CASES = {
    "two chains merge": [(1, 3), (2, 3)],
    "an insert overwrites the record": [(11, 12), (None, 12)],
    "an update keeps it": [(21, 22), (22, 22)],
    "it passes through the id of a record that it overwrites": [(31, 32), (32, 33)],
    "it returns and leaves again": [(41, 42), (42, 41), (41, 43)],
    "it is deleted": [(51, 52), (52, None)],
}


def test_levels_to_reattach_excludes_deleted_and_overwritten_records(spark, tmp_path):
    existing_ids = [1, 2, 11, 21, 31, 32, 41, 51]
    id_changes = (change for case in ID_CHANGE_CASES.values() for change in case)
    tables = {
        "salaries": [{"id": id_} for id_ in existing_ids],
        "experience_levels": [
            {"id": id_, "level": f"of {id_}"} for id_ in existing_ids
        ],
        "salary_changes": [
            {"seq": seq, "old_id": old, "new_id": new}
            for seq, (old, new) in enumerate(id_changes)
        ],
    }
    assert_same_rows(
        levels_to_reattach(spark, write_tables(tables, tmp_path)),
        [(2, 3, "of 2"), (21, 22, "of 21"), (31, 33, "of 31"), (41, 43, "of 41")],
    )
