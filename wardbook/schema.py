"""The four tables of the star schema, with the constraints that every load must meet."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's column types, primary key, other required columns and foreign keys.

    ``parents`` maps each foreign key column to the referenced table, whose key column has the same name.
    """

    name: str
    columns: dict[str, str]
    key: tuple[str, ...]
    required: tuple[str, ...] = ()
    parents: dict[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select only the declared columns, in schema order, and cast them to their declared types."""
        return df.selectExpr(
            *[
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in self.columns.items()
            ]
        )


CONTACT_COLUMNS = (
    "hospital_name",
    "address",
    "city",
    "state",
    "zip_code",
    "county",
    "phone_number",
)
FLAG_COLUMNS = ("in_2011_data", "in_2026_data", "has_name_conflict_2026")

HOSPITALS = TableSchema(
    "hospitals",
    columns={
        "facility_id": "string",
        **dict.fromkeys(CONTACT_COLUMNS, "string"),
        "hospital_type": "string",
        "hospital_ownership": "string",
        "emergency_services": "int",
        "beds": "double",
        "lat": "double",
        "lon": "double",
        **dict.fromkeys(FLAG_COLUMNS, "int"),
    },
    key=("facility_id",),
    required=FLAG_COLUMNS,
)

MEASURES = TableSchema(
    "measures",
    columns={
        "measure_id": "string",
        "measure_name": "string",
        "topic": "string",
        "file_year": "int",
    },
    key=("measure_id",),
    required=("measure_name", "topic", "file_year"),
)

# A null value means "listed but not reported"; a missing row means "not listed".
FACTS = TableSchema(
    "hospital_measures",
    columns={
        "facility_id": "string",
        "measure_id": "string",
        "file_year": "int",
        "value": "double",
    },
    key=("facility_id", "measure_id"),
    required=("file_year",),
    parents={"facility_id": HOSPITALS.name, "measure_id": MEASURES.name},
)

PAYMENT_REDUCTION = TableSchema(
    "hac_payment_reduction",
    columns={
        "facility_id": "string",
        "file_year": "int",
        "payment_reduction": "string",
    },
    key=("facility_id", "file_year"),
    parents={"facility_id": HOSPITALS.name},
)

STAR_TABLES = (HOSPITALS, MEASURES, FACTS, PAYMENT_REDUCTION)

# Auxiliary table for the scored topics' categorical results. Every key also exists in the fact table.
CATEGORICAL_RESULTS = TableSchema(
    "categorical_results",
    columns={
        "facility_id": "string",
        "measure_id": "string",
        "file_year": "int",
        "score_label": "string",
        "compared_to_national": "string",
    },
    key=FACTS.key,
    required=("file_year",),
)
