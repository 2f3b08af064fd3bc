"""Declared schemas of the input tables and of the stored forecast stages."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# A run is a single forecast, identified by forecast date and peril segment.
RUN_KEY = ["fc_month", "segment"]

_TEXT = StringType()
_FLAG = BooleanType()
_REAL = DoubleType()
_INT, _LONG = IntegerType(), LongType()
_DATE, _INSTANT = DateType(), TimestampType()
_MONEY = DecimalType(18, 2)
_EXPOSURE = DecimalType(18, 9)


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


@dataclass(frozen=True)
class InputSchema:
    """An input's required columns, plus the optional columns that only some reports need."""

    required: StructType
    optional: StructType = field(default_factory=StructType)

    @property
    def full(self) -> StructType:
        """The full schema: required columns followed by optional columns."""
        return StructType([*self.required, *self.optional])


INPUT_SCHEMAS = {
    "claims": InputSchema(
        _build_schema(
            claim_number=_TEXT,
            tbl_source=_TEXT,
            date_knowledge=_DATE,
            date_of_loss=_DATE,
            date_first_notice_of_loss=_DATE,
            peril=_TEXT,
            peril_group=_TEXT,
            cat_code=_TEXT,
            claim_count=_REAL,
        ),
        _build_schema(
            policy_id=_LONG,
            state=_TEXT,
            product=_TEXT,
            grid_x=_INT,
            grid_y=_INT,
            claim_status=_TEXT,
            total_incurred=_MONEY,
            loss_description=_TEXT,
            loaded_at=_INSTANT,
        ),
    ),
    "cat_coding": InputSchema(
        _build_schema(claim_number=_LONG, cat_ind=_FLAG, recoded_loss_date=_DATE),
        _build_schema(coded_at=_INSTANT),
    ),
    "peril_map": InputSchema(_build_schema(raw_peril=_TEXT, mapped_peril=_TEXT)),
    "premiums": InputSchema(
        _build_schema(
            policy_id=_LONG,
            date_knowledge=_DATE,
            date_calendar_month_accounting_basis=_DATE,
            state=_TEXT,
            product=_TEXT,
            carrier=_TEXT,
            written_base=_MONEY,
            earned_base=_MONEY,
            written_total_optionals=_MONEY,
            earned_total_optionals=_MONEY,
            written_optionals_equipment_breakdown=_MONEY,
            earned_optionals_equipment_breakdown=_MONEY,
            written_optionals_service_line=_MONEY,
            earned_optionals_service_line=_MONEY,
            written_policy_fee=_MONEY,
            earned_policy_fee=_MONEY,
            written_exposure=_EXPOSURE,
            earned_exposure=_EXPOSURE,
        )
    ),
    "expense_loads": InputSchema(
        _build_schema(
            state=_TEXT, product=_TEXT, carrier=_TEXT, expense_load_digital=_MONEY
        )
    ),
    "policies": InputSchema(
        _build_schema(policy_id=_LONG, policy_group_id=_LONG),
        _build_schema(
            state=_TEXT,
            product=_TEXT,
            year_built=_INT,
            date_effective=_DATE,
            date_end=_DATE,
        ),
    ),
    "policy_groups": InputSchema(
        _build_schema(policy_group_id=_LONG, date_first_effective=_DATE)
    ),
    "policy_movements": InputSchema(
        _build_schema(
            target_month=_DATE,
            number_of_activations=_LONG,
            number_of_reinstatements=_LONG,
            number_of_terminations=_LONG,
            number_of_expirations=_LONG,
        ),
        _build_schema(policy_id=_LONG, state=_TEXT, booked_at=_INSTANT),
    ),
    "finance_plan": InputSchema(
        _build_schema(report_month=_TEXT, pif=_TEXT), _build_schema(plan_month=_DATE)
    ),
    "selected_pattern": InputSchema(
        _build_schema(
            lag_month=_INT,
            percent_reported_by_lag_month=_REAL,
            cumulative_percent_reported_by_lag_month=_REAL,
        )
    ),
    "loss_ratio_picks": InputSchema(
        _build_schema(accident_month=_DATE, segment=_TEXT, loss_ratio=_REAL)
    ),
    "forecast_runs": InputSchema(_build_schema(fc_month=_DATE, segment=_TEXT)),
}

# Output schemas of the four forecast stages, in execution order.
STAGE_SCHEMAS = {
    "pattern": _build_schema(
        fc_month=_DATE,
        segment=_TEXT,
        lag_month=_INT,
        percent_report_by_lag_month_select=_REAL,
        cumulative_percent_reported_by_lag_month=_REAL,
    ),
    "ultimates": _build_schema(
        fc_month=_DATE,
        segment=_TEXT,
        date_knowledge=_DATE,
        accident_month=_DATE,
        accident_month_age=_INT,
        claim_count=_REAL,
        lag_month=_INT,
        percent_report_by_lag_month_select=_REAL,
        cumulative_percent_reported_by_lag_month=_REAL,
        ultimate_claim_count=_REAL,
    ),
    "runoff": _build_schema(
        fc_month=_DATE, segment=_TEXT, report_month=_DATE, claim_count_projection=_REAL
    ),
    "forecast": _build_schema(
        fc_month=_DATE,
        segment=_TEXT,
        report_month=_DATE,
        claim_count_projection_nonlagged_low=_REAL,
        claim_count_projection_nonlagged_mid=_REAL,
        claim_count_projection_nonlagged_high=_REAL,
        claim_count_projection=_REAL,
        claim_count_projection_low=_REAL,
        claim_count_projection_mid=_REAL,
        claim_count_projection_high=_REAL,
    ),
}
