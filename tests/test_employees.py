"""Employees, display names, commute checks, bonuses and route backfill."""

from __future__ import annotations

import pytest

from tests.sqlcheck import assert_same, connect
from wellpath.operators import commute as commute_ops
from wellpath.operators import names as name_ops
from wellpath.plans import jobs
from wellpath.sources import routes as route_ops

CASES = [
    ("name_candidates", jobs.name_candidates, name_ops.NAME_CANDIDATES_SQL, ()),
    ("shortest_unique_name", jobs.shortest_unique_name, name_ops.SHORTEST_UNIQUE_NAME_SQL, ()),
    ("display_name_collisions", jobs.display_name_collisions,
     name_ops.DISPLAY_NAME_COLLISIONS_SQL, ()),
    ("validate_commute", jobs.validate_commute, commute_ops.VALIDATE_COMMUTE_SQL, ()),
    ("clean_employees", jobs.clean_employees, commute_ops.CLEAN_EMPLOYEES_SQL,
     ("dbt_loaded_at",)),
    ("mobility_bonus", jobs.mobility_bonus, commute_ops.MOBILITY_BONUS_SQL, ()),
    ("incorrect_commutes", jobs.incorrect_commutes, commute_ops.INCORRECT_COMMUTES_SQL, ()),
    ("potential_mobility_bonus", jobs.potential_mobility_bonus,
     commute_ops.POTENTIAL_MOBILITY_BONUS_SQL, ()),
    ("bonus_cost_by_unit", jobs.bonus_cost_by_unit, commute_ops.BONUS_COST_BY_UNIT_SQL, ()),
    ("commute_mode_share", jobs.commute_mode_share, commute_ops.COMMUTE_MODE_SHARE_SQL, ()),
    ("redact_addresses", jobs.redact_addresses, commute_ops.REDACT_ADDRESSES_SQL, ()),
    ("parse_route_replies", jobs.parse_route_replies, route_ops.PARSE_ROUTE_REPLIES_SQL, ()),
    ("unresolved_routes", jobs.unresolved_routes, route_ops.UNRESOLVED_ROUTES_SQL, ()),
    ("backfill_distances", jobs.backfill_distances, route_ops.BACKFILL_DISTANCES_SQL, ()),
    ("refresh_commute_distances", jobs.refresh_commute_distances,
     route_ops.REFRESH_COMMUTE_DISTANCES_SQL, ()),
]


@pytest.mark.parametrize("name,job,sql,drop", CASES, ids=[c[0] for c in CASES])
def test_matches_result_sql(spark, data_dir, name, job, sql, drop):
    assert_same(job(spark, data_dir), connect(data_dir), sql, drop)
