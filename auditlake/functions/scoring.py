"""Risk-dimension expressions over one enriched event row.

Each function returns a native Spark expression; category tests are exact,
case-sensitive text matches, and unknown categories fall through to 0 points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from auditlake.policy import DEFAULT_POLICY, Policy


def _lookup(value: Column, table: dict, default=0) -> Column:
    """CASE value WHEN k THEN v ... ELSE default, as a literal chain."""
    expr = None
    for key, points in table.items():
        expr = (F.when(value == F.lit(key), F.lit(points)) if expr is None
                else expr.when(value == F.lit(key), F.lit(points)))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def action_class(action: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return _lookup(action, policy.action_classes, default="read")


def base_action_points(action: Column, sensitivity: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Dimension-2 points before the failure bonus and the cap."""
    cls = action_class(action, policy)
    expr = None
    for name, points in policy.action_points.items():
        branch = _lookup(sensitivity, points)
        expr = F.when(cls == name, branch) if expr is None else expr.when(cls == name, branch)
    return expr.otherwise(F.lit(0))


def is_failure(status: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return F.coalesce(status == F.lit(policy.failure_status), F.lit(False))


def time_points(tc: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    return _lookup(tc, policy.time_points)


def dim1_time(tc: Column, habitual: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    base = time_points(tc, policy)
    return F.when(F.coalesce(habitual, F.lit(False)), F.floor(base / 2)).otherwise(base).cast("int")


def dim2_action_sensitivity(action: Column, sensitivity: Column, status: Column,
                            policy: Policy = DEFAULT_POLICY) -> Column:
    bonus = F.when(is_failure(status, policy), F.lit(policy.failure_bonus)).otherwise(F.lit(0))
    return F.least(base_action_points(action, sensitivity, policy) + bonus,
                   F.lit(policy.dimension_cap)).cast("int")


def owners_of(resource: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """Array of owning departments of a resource; null when it has none."""
    expr = None
    for res, owners in policy.resource_owners.items():
        arr = F.array(*[F.lit(o) for o in owners])
        expr = F.when(resource == res, arr) if expr is None else expr.when(resource == res, arr)
    return expr


def is_cross_department(resource: Column, department: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    """The resource has owners and the department is not one of them (null department is not).

    One CASE over the owned resources, each testing membership of its owner
    list, keeps the generated code small.
    """
    expr = None
    for res, owners in policy.resource_owners.items():
        outside = ~F.coalesce(department.isin(*owners), F.lit(False))
        expr = F.when(resource == res, outside) if expr is None else expr.when(resource == res, outside)
    return F.coalesce(expr.otherwise(F.lit(False)), F.lit(False))


def is_grant_violation(resource: Column, grants: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    checked = resource.isin(*policy.grant_checked_resources)
    has_grant = F.coalesce(F.array_contains(F.coalesce(grants, F.array().cast("array<string>")), resource),
                           F.lit(False))
    return F.coalesce(checked & ~has_grant, F.lit(False))


def dim3_resource(resource: Column, sensitivity: Column, department: Column, grants: Column,
                  policy: Policy = DEFAULT_POLICY) -> Column:
    cross = F.when(is_cross_department(resource, department, policy),
                   _lookup(sensitivity, policy.cross_department_points)).otherwise(F.lit(0))
    grant = F.when(is_grant_violation(resource, grants, policy),
                   _lookup(sensitivity, policy.grant_points)).otherwise(F.lit(0))
    return F.least(F.lit(policy.dimension_cap), F.greatest(cross, grant)).cast("int")


def is_inactive(is_active: Column) -> Column:
    return F.coalesce(is_active == F.lit(False), F.lit(False))


def dim4_stale(is_active: Column, days_inactive: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    days = F.coalesce(days_inactive, F.lit(0))
    expr = F.when(is_inactive(is_active), F.lit(policy.inactive_points))
    for limit, points in policy.stale_steps:
        expr = expr.when(days > limit, F.lit(points))
    return expr.otherwise(F.lit(0)).cast("int")


def dim5_privilege(privilege: Column, tc: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    elevated = F.coalesce(privilege.isin(*policy.elevated_privileges), F.lit(False))
    return F.when(elevated, _lookup(tc, policy.privilege_time_points)).otherwise(F.lit(0)).cast("int")


def total_score(dims: list, policy: Policy = DEFAULT_POLICY) -> Column:
    total = dims[0]
    for d in dims[1:]:
        total = total + d
    return F.least(total, F.lit(policy.score_cap)).cast("int")


def may_be_flagged(policy: Policy = DEFAULT_POLICY) -> Column:
    """False for log events that stay below the flagging threshold whatever their user's profile and habits are.

    Each dimension that depends on the user counts with the most points that it can give; suppression only takes points away.
    """
    c = F.col
    tc, sensitivity = c("time_classification"), c("resource_sensitivity")
    resource = F.greatest(F.lit(0), _lookup(sensitivity, policy.cross_department_points), _lookup(sensitivity, policy.grant_points))
    stale = max(0, policy.inactive_points, *(points for _, points in policy.stale_steps))
    most = (time_points(tc, policy) + dim2_action_sensitivity(c("action"), sensitivity, c("status"), policy)
            + F.least(F.lit(policy.dimension_cap), resource) + F.lit(stale) + F.greatest(F.lit(0), _lookup(tc, policy.privilege_time_points)))
    return most >= policy.flag_threshold


def band(score: Column, policy: Policy = DEFAULT_POLICY) -> Column:
    expr = None
    for bound, name in policy.bands:
        expr = F.when(score >= bound, F.lit(name)) if expr is None else expr.when(score >= bound, F.lit(name))
    return expr.otherwise(F.lit("LOW"))


def severity_rank(severity: Column) -> Column:
    """0 for LOW up to 3 for CRITICAL."""
    return (F.when(severity == "CRITICAL", 3).when(severity == "HIGH", 2)
            .when(severity == "MEDIUM", 1).otherwise(0))


def severity_from_rank(rank: Column) -> Column:
    return (F.when(rank >= 3, "CRITICAL").when(rank == 2, "HIGH")
            .when(rank == 1, "MEDIUM").otherwise("LOW"))


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("null"))


def anomaly_signals(row: dict, policy: Policy = DEFAULT_POLICY) -> Column:
    """One phrase per non-zero dimension, in dimension order, joined by '; '.

    ``row`` maps column names to expressions; it needs the five dims plus
    time_classification, action, resource_sensitivity, resource, status,
    department, days_inactive and privilege_level.
    """
    g = row.get
    failed = F.when(is_failure(g("status"), policy), F.lit(" failed")).otherwise(F.lit(""))
    days = F.coalesce(g("days_inactive").cast("string"), F.lit("unknown"))
    phrases = [
        F.when(g("dim1_time") > 0, F.concat(F.lit("Off-hours access ("), _text(g("time_classification")), F.lit(")"))),
        F.when(g("dim2_action_sensitivity") > 0,
               F.concat(_text(g("action")), F.lit(" on "), _text(g("resource_sensitivity")),
                        F.lit("-sensitivity "), _text(g("resource")), failed)),
        F.when(g("dim3_resource") > 0,
               F.concat(F.lit("Cross-department / ungranted access to "), _text(g("resource")),
                        F.lit(" by "), _text(g("department")))),
        F.when(g("dim4_stale") > 0, F.concat(F.lit("Stale account (days_inactive="), days, F.lit(")"))),
        F.when(g("dim5_privilege") > 0,
               F.concat(F.lit("Elevated privilege ("), _text(g("privilege_level")), F.lit(") at "),
                        _text(g("time_classification")))),
    ]
    return F.array_join(F.array_compact(F.array(*phrases)), "; ")
