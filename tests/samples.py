"""Helpers for building small input tables. All hospitals and values in the tests are synthetic."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CONDITIONS = ("heart_attack", "heart_failure", "pneumonia")
SCORE_COLUMNS = (
    "facility_id facility_name address city_town state zip_code county_parish telephone_number "
    "measure_id measure_name score footnote start_date end_date"
)
TEXT_COLUMNS = {
    "directory_2011": (
        "provider_number hospital_name address_1 address_2 address_3 city state zip_code county "
        "phone_number hospital_type hospital_ownership emergency_services"
    ),
    "outcomes_2011": "provider_number hospital_name state footnote "
    + " ".join(
        f"{metric}_{condition}"
        for metric in ("mortality", "readmission", "patients")
        for condition in CONDITIONS
    ),
    "complications_2026": f"{SCORE_COLUMNS} compared_to_national denominator lower_estimate higher_estimate",
    "infections_2026": f"{SCORE_COLUMNS} compared_to_national",
    "readmissions_2026": (
        "facility_id facility_name state measure_name number_of_discharges footnote excess_readmission_ratio "
        "predicted_readmission_rate expected_readmission_rate number_of_readmissions start_date end_date"
    ),
    "spending_2026": SCORE_COLUMNS,
    "timely_care_2026": f"{SCORE_COLUMNS} care_condition sample",
    "hac_program_2026": (
        "facility_id facility_name state fiscal_year psi_90_composite_value psi_90_w_z_score psi_90_start_date "
        "hai_end_date total_hac_score total_hac_footnote payment_reduction "
    )
    + " ".join(
        f"{infection}_sir {infection}_w_z_score {infection}_footnote"
        for infection in ("clabsi", "cauti", "ssi", "cdi", "mrsa")
    ),
    "archive_2022": (
        "topic hospital state hospital_type hospital_ownership beds lat lon "
        "mort_30_ami mort_30_hf mort_30_copd mort_30_stk clabsi_sir cauti_sir mrsa_sir"
    ),
}

TEXT, TIME = pa.string(), pa.timestamp("us")
SCHEMAS = {
    **{
        name: pa.schema(
            {"row_no": pa.int64(), **dict.fromkeys(column_names.split(), TEXT)}
        )
        for name, column_names in TEXT_COLUMNS.items()
    },
    "extract_files": pa.schema(
        {
            "file_id": pa.int64(),
            "topic": TEXT,
            "file_name": TEXT,
            "received_at": TIME,
            "csv_text": TEXT,
        }
    ),
    "score_revisions": pa.schema(
        {
            "revision_id": pa.int64(),
            **dict.fromkeys(["facility_id", "topic", "measure_id", "score"], TEXT),
            "withdrawn": pa.bool_(),
            "revised_at": TIME,
            "received_at": TIME,
        }
    ),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write every input table as Parquet. Omitted columns are null, and ``row_no`` defaults to the row's position."""
    for name, schema in SCHEMAS.items():
        rows = [{"row_no": n, **row} for n, row in enumerate(tables.pop(name, []), 1)]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    assert not tables, f"No such tables: {list(tables)}"
    return str(folder)


def append_stream_file(folder: Path, table: str, rows: list[dict]) -> str:
    """Append one Parquet file to a streaming source table."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS[table]),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )
    return str(folder)


def day(offset_days: float) -> datetime:
    return datetime(2026, 3, 1) + timedelta(days=offset_days)


def make_directory_row(facility_id: str | None, **cells) -> dict:
    return {"provider_number": facility_id, **cells}


def make_score_row(
    facility_id: str | None, code: str | None, score=None, **cells
) -> dict:
    return {
        "facility_id": facility_id,
        "measure_id": code,
        "score": None if score is None else str(score),
        **cells,
    }


def download(
    file_id: int, csv_text: str | None, topic: str = "HAIs", received: float = 0
) -> dict:
    return {
        "file_id": file_id,
        "topic": topic,
        "file_name": "page.csv",
        "received_at": day(received),
        "csv_text": csv_text,
    }


def revision(
    revision_id: int, facility_id: str, score, revised_day: float, **cells
) -> dict:
    """Build a heart attack mortality revision with no arrival delay. ``cells`` overrides the default values."""
    timestamps = {"revised_at": day(revised_day), "received_at": day(revised_day)}
    score_row = make_score_row(
        facility_id, "MORT_30_AMI", score, topic="Complications_and_Deaths"
    )
    return {"revision_id": revision_id, **score_row, **timestamps, **cells}
