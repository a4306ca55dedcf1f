"""Paths through courses, times to a pass, gateway courses, periods, grade totals and merged corrections. All records are made up."""

from datetime import datetime, timezone

import numpy as np
import pytest

from gradewise.operators import corrections, periods
from gradewise.operators import ratings as R
from gradewise.operators.pathways import frequent_paths, gateway_courses, time_to_pass
from gradewise.plans import insights, pathways, ratings
from helpers import assert_same, duck

SCHEMA = "sid long, cid long, gpa double, grade string, semester int, recorded_at timestamp, source_file string, remarks string"
JOBS = [
    (pathways.course_paths, pathways.COURSE_PATHS_SQL),
    (pathways.time_to_pass, pathways.TIME_TO_PASS_SQL),
    (insights.grade_cube, insights.GRADE_CUBE_SQL),
    (ratings.apply_corrections, ratings.CORRECTED_RATINGS_SQL),
]


def records(spark, rows):
    at = datetime(2025, 1, 1, tzinfo=timezone.utc)
    return spark.createDataFrame([(s, c, 3.0, g, t, at, "a.csv", None) for s, c, t, g in rows], SCHEMA)


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_jobs_match_sql(spark, folder, small_folder, job, sql):
    for where in (folder, small_folder):
        assert_same(job(spark, where), duck(where), sql)


@pytest.mark.parametrize("job,sql", JOBS[1:], ids=[j.__name__ for j, _ in JOBS[1:]])
def test_odd_tables_match_sql(spark, odd_folder, job, sql):
    assert_same(job(spark, odd_folder), duck(odd_folder), sql)


def test_paths_keep_the_order_of_semesters(spark):
    steps = [(1, 10, 1), (1, 20, 2), (1, 30, 3), (1, 40, 4), (2, 10, 1), (2, 20, 2), (2, 30, 2), (2, 40, 3), (3, 40, 1), (3, 10, 2)]
    rows = [(s, c, 20200 + t, "B") for s, c, t in steps] + [(1, 20, 20203, "A"), (3, 20, 20201, "W")]
    got = {(tuple(r.path), r.students, round(r.share, 4)) for r in frequent_paths(spark, records(spark, rows), 0.6).collect()}
    assert got == {((10, 20, 40), 2, 0.6667), ((10, 30, 40), 2, 0.6667)}
    longest = {tuple(r.path) for r in frequent_paths(spark, records(spark, rows), 0.3).collect()}
    assert longest == {(10, 20, 30), (10, 20, 40), (10, 30, 40), (20, 30, 40), (10, 20, 30, 40)}


def test_students_who_leave_count_only_as_long_as_they_stay(spark):
    # One passes at once, one in the third semester, one leaves after the second without a pass.
    rows = [(1, 7, 20201, "A"), (2, 7, 20201, "F"), (2, 7, 20211, "D-"), (3, 7, 20201, "W"), (3, 8, 20202, "A")]
    got = sorted(tuple(r) for r in time_to_pass(records(spark, rows)).where("cid = 7").collect())
    assert [g[:4] for g in got] == [(7, 1, 3, 1), (7, 2, 2, 0), (7, 3, 1, 1)]
    assert [round(g[4], 9) for g in got] == [round(1 / 3, 9), round(1 / 3, 9), 1.0]


def test_merges_equal_a_rebuild_and_leave_other_parts_alone(spark, tmp_path):
    # Course 7 lacks two students for the least number of rows; the second export brings the last one.
    old = [(s, c, 20201, "B") for s in range(60) for c in range(8) if c < 7 or s < 19]
    first, second = [(20, 7, 20202, "A"), (3, 2, 20202, "F")], [(21, 7, 20202, "C")]
    folder, so_far = f"{tmp_path}/kept", old
    corrections.write_ratings(records(spark, old), folder)
    rebuilt = lambda rows: sorted(map(tuple, R.training_ratings(records(spark, rows)).collect()))
    kept = lambda: sorted(tuple(r)[:4] for r in corrections.current_ratings(spark, folder).collect())
    assert kept() == rebuilt(old)
    for name, new in (("one", first), ("two", second), ("three", [])):
        before = {p: n for p, n in corrections.current_ratings(spark, folder).groupBy("part").count().collect()}
        parts = corrections.merge_export(records(spark, new), folder, name)
        so_far = so_far + new
        assert kept() == rebuilt(so_far)
        assert len(parts) < len(before) and bool(parts) == bool(new)
        assert name != "two" or len(parts) > 10
        assert corrections.merge_export(records(spark, new), folder, name) == [] and kept() == rebuilt(so_far)


def test_an_interrupted_merge_can_be_run_again(spark, tmp_path, monkeypatch):
    old, new = [(s, c, 20201, "B") for s in range(30) for c in range(7)], [(1, 3, 20202, "A")]
    corrections.write_ratings(records(spark, old), f"{tmp_path}/kept")
    with monkeypatch.context() as m:
        m.setattr(corrections, "_finish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            corrections.merge_export(records(spark, new), f"{tmp_path}/kept", "late")
    corrections.merge_export(records(spark, new), f"{tmp_path}/kept", "late")
    got = {(r.sid, r.cid): (r.score, r.previous_score) for r in corrections.merged_ratings(spark, f"{tmp_path}/kept").collect()}
    assert len(got) == 210 and got[1, 3] == (10, 8) and got[1, 4] == (8, 8)


def solved_importance(courses, effects):
    """Importances as the solution of the linear equations; ``effects`` has the columns of course_order_effect."""
    at = {c: i for i, c in enumerate(courses)}
    weight = np.zeros((len(at), len(at)))
    for prior, cid, n, mean, _, other in effects:
        if other is not None and mean - other > 1e-6:
            weight[at[prior], at[cid]] = n * (mean - other)
    total = weight.sum(axis=0)
    share = np.where(total > 0, weight / np.where(total > 0, total, 1), 1 / len(at))
    return dict(zip(courses, np.linalg.solve(np.eye(len(at)) - 0.85 * share, np.full(len(at), 0.15 / len(at)))))


def test_gateway_courses_solve_the_equations(spark, folder, odd_folder):
    valid = "grade IN ('F','D-','D','D+','C-','C','C+','B-','B','B+','A-','A') AND student_id IS NOT NULL AND semester IS NOT NULL"
    for where in (folder, odd_folder):
        con = duck(where)
        courses = [c for c, in con.execute(f"SELECT DISTINCT course_id FROM grade_records WHERE {valid} AND course_id IS NOT NULL ORDER BY 1").fetchall()]
        want = solved_importance(courses, con.execute(insights.COURSE_ORDER_SQL).fetchall())
        got = dict(map(tuple, pathways.gateway_courses(spark, where).collect()))
        assert got.keys() == want.keys() and sum(got.values()) == pytest.approx(1)
        assert max(abs(got[c] - want[c]) for c in courses) < 1e-9


def test_the_course_that_helps_in_others_ranks_first(spark):
    # Students who took course 1 first do well in 2 and 3; those who did not fail there.
    rows = [(s, 1, 20201, "B") for s in range(5)] + [(s, c, 20202, "A" if s < 5 else "F") for s in range(10) for c in (2, 3)]
    got = dict(map(tuple, gateway_courses(spark, records(spark, rows)).collect()))
    assert got[1] > got[2] == got[3] > 0
    assert gateway_courses(spark, records(spark, rows[:0])).count() == 0
    assert [r.importance for r in gateway_courses(spark, records(spark, rows[:1])).collect()] == [pytest.approx(1)]


def close(estimate, true):
    return abs(estimate - true) <= max(2, 0.05 * true)


def test_periods_count_every_student_once(spark, folder, odd_folder):
    for where in (folder, odd_folder):
        want = duck(where).execute("""
            WITH r AS (SELECT DISTINCT student_id, semester FROM grade_records WHERE student_id IS NOT NULL AND semester IS NOT NULL),
            s AS (SELECT DISTINCT semester FROM r)
            SELECT a.semester, z.semester, count(DISTINCT student_id) FROM s a JOIN s z ON a.semester <= z.semester
            JOIN r ON r.semester BETWEEN a.semester AND z.semester GROUP BY ALL""").fetchall()
        got = {(r.first_semester, r.last_semester): r.students for r in insights.students_in_any_period(spark, where).collect()}
        assert len(got) == len(want) and all(close(got[a, z], n) for a, z, n in want)


def test_later_exports_add_to_the_stored_summaries(spark, tmp_path):
    path, answer = f"{tmp_path}/summaries", lambda: sorted(map(tuple, periods.students_in_periods(spark, path).collect()))
    first, second = [(s, 1, 20201, "W") for s in range(30)], [(s, 1, 20202, "A") for s in range(20, 40)] + [(50, 1, 20201, "A")]
    periods.add_summaries(records(spark, first), path)
    assert answer() == [(20201, 20201, 30)]
    written = {f: f.read_bytes() for f in (tmp_path / "summaries").glob("*.parquet")}
    for _ in range(2):
        periods.add_summaries(records(spark, second), path)
        assert answer() == [(20201, 20201, 31), (20201, 20202, 41), (20202, 20202, 20)]
    assert all(f.read_bytes() == b for f, b in written.items())
