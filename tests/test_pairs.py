import pytest

from conftest import SMALL, assert_matches_sql
from rillet.plans import pairs as P

CASES = [
    (P.inner_join, P.MATCHED_PAIRS_SQL),
    (P.left_outer_join, P.LEFT_PADDED_PAIRS_SQL),
    (P.right_outer_join, P.RIGHT_PADDED_PAIRS_SQL),
    (P.full_outer_join, P.BOTH_PADDED_PAIRS_SQL),
    (P.in_subquery, P.LEFT_ROWS_WITH_RIGHT_KEY_SQL),
    (P.union_distinct, P.UNION_DISTINCT_SQL),
    (P.union_all, P.UNION_ALL_SQL),
    (P.intersect_distinct, P.INTERSECT_DISTINCT_SQL),
    (P.intersect_all, P.INTERSECT_ALL_SQL),
    (P.minus_distinct, P.EXCEPT_DISTINCT_SQL),
    (P.minus_all, P.EXCEPT_ALL_SQL),
    (P.ordered_multi_sink, P.SORTED_PAGES_SQL),
]


@pytest.mark.parametrize("folder", SMALL)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_pages_written_to_own_folders(spark, tmp_path):
    left, _ = P.read_pair(spark, SMALL[0])
    positioned = P.sorted_left_rows(left)
    P.write_pages(positioned, str(tmp_path))
    n = left.count()
    assert spark.read.parquet(str(tmp_path / "fetch")).count() == min(5, n)
    assert spark.read.parquet(str(tmp_path / "offset")).count() == n - 1
    assert spark.read.parquet(str(tmp_path / "page")).count() == min(2, n - 1)
