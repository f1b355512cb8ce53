"""Audit policy: every constant that scoring, suppression and labelling use.

The rules are kept as plain data in one frozen object so that a single policy
feeds every operator; the operators compile it into literal Spark expressions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Severity bands, lowest first.
SEVERITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")

# Columns every raw access log must carry.
ACCESS_LOG_COLUMNS = (
    "event_id", "timestamp", "user_id", "username", "action", "resource",
    "resource_sensitivity", "status", "source_ip", "time_classification",
)

# Columns every profile export must carry (email is optional).
PROFILE_COLUMNS = (
    "user_id", "username", "department", "job_title", "privilege_level",
    "systems_access", "last_login", "days_inactive", "is_active", "hire_date",
)

# Behaviour features counted per user and per cohort.
BEHAVIOR_FEATURES = (
    "time_classification", "action", "resource_sensitivity", "resource", "source_ip",
)

# The five score columns, in dimension order.
DIMENSIONS = (
    "dim1_time", "dim2_action_sensitivity", "dim3_resource", "dim4_stale", "dim5_privilege",
)


@dataclass(frozen=True)
class Policy:
    """Scoring, suppression, labelling and reporting rules."""

    # Dimension 1: points per time class; halved (rounded down) when habitual.
    time_points: dict = field(default_factory=lambda: {
        "night": 20, "weekend": 12, "unusual_hours": 8,
    })
    habitual_min_count: int = 2

    # Dimension 2: action classes and points per sensitivity; other actions read.
    action_classes: dict = field(default_factory=lambda: {
        "export_data": "export", "admin_operation": "admin",
    })
    action_points: dict = field(default_factory=lambda: {
        "read": {"low": 0, "medium": 2, "high": 8, "restricted": 15},
        "admin": {"low": 3, "medium": 8, "high": 18, "restricted": 23},
        "export": {"low": 5, "medium": 10, "high": 20, "restricted": 25},
    })
    failure_status: str = "failure"
    failure_bonus: int = 5
    dimension_cap: int = 25

    # Dimension 3: owning departments per resource, and points per sensitivity.
    resource_owners: dict = field(default_factory=lambda: {
        "HRIS": ("HR",),
        "GL_System": ("Finance",),
        "Customer_Vault": ("Sales", "Support", "Marketing"),
        "Admin_Console": ("IT", "Security"),
        "SIEM": ("IT", "Security"),
        "Data_Lake": ("Engineering", "IT"),
        "Email_Archive": ("Legal", "Compliance"),
    })
    cross_department_points: dict = field(default_factory=lambda: {
        "low": 8, "medium": 15, "high": 25, "restricted": 25,
    })
    grant_checked_resources: tuple = ("PROD_DB", "SIEM")
    grant_points: dict = field(default_factory=lambda: {
        "low": 6, "medium": 12, "high": 25, "restricted": 25,
    })

    # Dimension 4: inactive accounts, else thresholds on days_inactive (exclusive).
    inactive_points: int = 15
    stale_steps: tuple = ((90, 12), (30, 8), (7, 4))

    # Dimension 5: elevated privileges at off-hours.
    elevated_privileges: tuple = ("admin", "power-user")
    privilege_time_points: dict = field(default_factory=lambda: {
        "night": 15, "weekend": 8, "unusual_hours": 8,
    })

    # Total and bands: (lower bound, band), highest first; below all is LOW.
    score_cap: int = 100
    bands: tuple = ((60, "CRITICAL"), (50, "HIGH"), (40, "MEDIUM"))
    flag_threshold: int = 40

    # Suppression rules.
    admin_privilege: str = "admin"
    new_hire_months: float = 3.0
    missing_tenure_months: float = 99.0
    month_end_departments: tuple = ("Finance", "Accounting")
    month_end_first_day: int = 28

    # Labelling archetypes.
    stale_label_days: int = 45
    sensitive_levels: tuple = ("high", "medium")
    off_hours: tuple = ("night", "weekend", "unusual_hours")

    # Thin histories and cohort fallback.
    low_confidence_events: int = 5

    # Quality targets of the evaluation run (inclusive).
    target_precision: float = 0.75
    target_recall: float = 0.70
    target_f1: float = 0.72

    def action_class_of(self, action: str) -> str:
        return self.action_classes.get(action, "read")


DEFAULT_POLICY = Policy()

# Suppression reason texts, in the order they are reported.
REASON_ADMIN_NIGHT = "Admin works nights (Dim1 time suppressed)"
REASON_NEW_HIRE = "New hire <3mo (Dim3 resource suppressed)"
REASON_FAILED_LOW = "Failed access on non-sensitive resource (Dim2 failed-bonus suppressed)"
REASON_MONTH_END = "Month-end Finance close (severity downgraded)"
REASON_INACTIVE = "Inactive account — escalated to CRITICAL"
REASONS = (REASON_ADMIN_NIGHT, REASON_NEW_HIRE, REASON_FAILED_LOW, REASON_MONTH_END, REASON_INACTIVE)

# Recommended response actions, in the order they are tested.
ACTION_QUARANTINE_EXPORT = "Block/quarantine the export and review the data destination for exfiltration"
ACTION_VERIFY_NEED = "Verify business justification for {department} access to {resource}"
ACTION_REVIEW_PRIVILEGE = "Review the account's privileged-access grants and recent admin activity"
ACTION_CONFIRM_ACCOUNT = "Confirm the account is still required; disable if the user has left or is dormant"
ACTION_INSPECT_FAILURES = "Inspect surrounding events for repeated failures (credential probing)"
ACTION_ASK_MANAGER = "Review the access event with the user's manager for business justification"
ACTION_AUDIT_WINDOW = "Audit this user's access in the surrounding 72 hours"
MAX_ACTIONS = 3

# Closing sentence of every rule-based narrative.
NARRATIVE_CLOSING = "The combination is consistent with potential insider risk and warrants review."

# Defaults for the fields of an ad-hoc scoring request.
ADHOC_DEFAULTS = {
    "action": "export_data",
    "resource": "Customer_Vault",
    "resource_sensitivity": "high",
    "status": "success",
    "time_classification": "night",
    "source_ip": "0.0.0.0",
    "user_id": "AD-HOC",
    "username": "ad-hoc.user",
    "department": "IT",
    "job_title": "Analyst",
    "privilege_level": "user",
    "systems_access": "",
    "days_inactive": 0,
    "is_active": True,
    "tenure_months": 24.0,
}
