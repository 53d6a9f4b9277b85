"""Layout definitions for the raw extracts. A new source in a supported format needs only a new ``Layout``."""

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardbook.functions.cells import in_final_parentheses, slugify_name, tidy

CURRENT_YEAR = 2026

# Maps each contact column of the hospitals table to its header in the 2026 files.
CONTACT_HEADERS = {
    "hospital_name": "Facility Name",
    "address": "Address",
    "city": "City/Town",
    "state": "State",
    "zip_code": "ZIP Code",
    "county": "County/Parish",
    "phone_number": "Telephone Number",
}

# Metadata (non-metric) headers of the scored topics.
_SCORED_METADATA = (
    "Facility ID",
    *CONTACT_HEADERS.values(),
    "Measure ID",
    "Measure Name",
    "Condition",
    "Compared to National",
    "Footnote",
    "Start Date",
    "End Date",
)

# Spreadsheet tools give this prefix to a column that had no header.
PLACEHOLDER_HEADER = "Unnamed"

# Header words that are exceptions to title case.
_HEADER_WORDS = (
    "of",
    "PSI",
    "SIR",
    "CLABSI",
    "CAUTI",
    "SSI",
    "CDI",
    "MRSA",
    "HAC",
    "AMI",
    "HF",
    "COPD",
    "STK",
)


def column_name(header: str) -> str:
    """Convert a header to a snake_case column name, e.g. ``City/Town`` to ``city_town``."""
    return slugify_name(header).lower()


def column_to_header(column: str) -> str:
    """``psi_90_w_z_score`` becomes ``PSI 90 W Z Score``."""
    case_overrides = {word.lower(): word for word in _HEADER_WORDS}
    return " ".join(
        case_overrides.get(word, word.capitalize()) for word in column.split("_")
    )


@dataclass(frozen=True, eq=False)
class Layout:
    """The roles of an extract's columns, identified by source header.

    A layout with a ``code_header`` is in long format, with one row per hospital and code; otherwise it is wide.
    If ``metadata`` is set, all non-metadata columns are metrics; otherwise ``declared_metrics`` lists them.
    ``renames`` overrides the default ``column_name`` mapping for specific headers, and
    ``id_text`` extracts the ID from values that need more than whitespace trimming.
    """

    table: str
    topic: str | None
    year: int = CURRENT_YEAR
    id_header: str = "Facility ID"
    code_header: str | None = None
    label_header: str | None = None
    primary_metric: str | None = None
    declared_metrics: tuple[str, ...] = ()
    metadata: tuple[str, ...] = ()
    metadata_suffixes: tuple[str, ...] = ()
    other_required: tuple[str, ...] = ()
    renames: dict[str, str] = field(default_factory=dict)
    metric_names: dict[str, str] = field(default_factory=dict)
    id_prefix: str | None = None
    id_text: Callable[[Column], Column] | None = None

    @property
    def is_long(self) -> bool:
        return self.code_header is not None

    @property
    def required_headers(self) -> list[str]:
        return [
            header
            for header in (self.id_header, self.code_header, *self.other_required)
            if header
        ]

    @property
    def measure_prefix(self) -> str:
        return self.id_prefix or f"{self.topic.upper()}__"

    def column(self, header: str) -> str:
        return self.renames.get(header, column_name(header))

    def metric_columns(self, columns: list[str]) -> list[str]:
        """Return the metric column names for an extract with the given columns."""
        if not self.metadata:
            return [self.column(header) for header in self.declared_metrics]
        metadata_columns = {self.column(header) for header in self.metadata}
        suffixes = tuple(column_name(suffix) for suffix in self.metadata_suffixes)
        return [
            name
            for name in columns
            if name not in metadata_columns and not name.endswith(suffixes)
        ]

    def is_metric_header(self, header: Column) -> Column:
        """Apply the ``metric_columns`` rules to headers stored as column values, as in downloaded files."""
        if not self.metadata:
            return header.isin(*self.declared_metrics)
        is_excluded = header.isin("", *self.metadata) | header.startswith(
            PLACEHOLDER_HEADER
        )
        for suffix in self.metadata_suffixes:
            is_excluded |= header.endswith(suffix)
        return ~is_excluded

    def measure_suffix(self, column: str) -> str:
        """Return the measure ID suffix for a metric column. Only the primary metric has no suffix."""
        if not self.is_long:
            return column.upper()
        is_primary = self.primary_metric is not None and column == self.column(
            self.primary_metric
        )
        return "" if is_primary else f"__{column.upper()}"

    def measure_id(self, code_slug: Column, suffix: Column) -> Column:
        """Build the measure ID, which is null for long-format rows without a code."""
        return F.concat(
            F.lit(self.measure_prefix), *([code_slug] if self.is_long else []), suffix
        )

    def owns(self, measure_id: str) -> bool:
        return measure_id.startswith(self.measure_prefix)

    def split_measure_id(self, measure_id: str) -> tuple[str, str]:
        """Split one of this layout's measure IDs into its code slug and suffix."""
        unprefixed_id = measure_id.removeprefix(self.measure_prefix)
        code = unprefixed_id.partition("__")[0] if self.is_long else ""
        return code, unprefixed_id.removeprefix(code)


def _build_scored_layout(table: str, topic: str) -> Layout:
    return Layout(
        table,
        topic,
        code_header="Measure ID",
        label_header="Measure Name",
        primary_metric="Score",
        metadata=_SCORED_METADATA,
        renames={"Condition": "care_condition"},
    )


DIRECTORY = Layout(
    "directory_2011",
    topic=None,
    year=2011,
    id_header="Provider Number",
    other_required=(
        "Hospital Name",
        "Address 1",
        "City",
        "State",
        "ZIP Code",
        "County",
        "Phone Number",
        "Hospital Type",
        "Hospital Ownership",
        "Emergency Services",
    ),
    id_text=tidy,
)

# Maps the published header of each 2011 rate to its rate type and condition.
_RATES_2011 = {
    f"Hospital 30-Day {label} Rates from {condition}": (rate_type, condition)
    for rate_type, label in {
        "Mortality": "Death (Mortality)",
        "Readmission": "Readmission",
    }.items()
    for condition in ("Heart Attack", "Heart Failure", "Pneumonia")
}

OUTCOMES = Layout(
    "outcomes_2011",
    "Legacy_2011",
    year=2011,
    id_header="Provider Number",
    declared_metrics=tuple(_RATES_2011),
    renames={
        header: column_name(" ".join(rate)) for header, rate in _RATES_2011.items()
    },
    metric_names={
        column_name(
            f"{rate_type} {condition}"
        ): f"{rate_type} Rate - {condition} (2011)"
        for rate_type, condition in _RATES_2011.values()
    },
    id_prefix="LEGACY2011_",
)

COMPLICATIONS = _build_scored_layout("complications_2026", "Complications_and_Deaths")
INFECTIONS = _build_scored_layout("infections_2026", "HAIs")
SPENDING = _build_scored_layout("spending_2026", "Payment_and_Value_of_Care")
TIMELY_CARE = _build_scored_layout("timely_care_2026", "Timely_and_Effective_Care")

READMISSIONS = Layout(
    "readmissions_2026",
    "Readmissions_Reduction_Program",
    code_header="Measure Name",
    declared_metrics=(
        "Number of Discharges",
        "Excess Readmission Ratio",
        "Predicted Readmission Rate",
        "Expected Readmission Rate",
        "Number of Readmissions",
    ),
)

PENALTY_PROGRAM = Layout(
    "hac_program_2026",
    "HAC_Reduction_Program",
    metadata=(
        "Facility ID",
        "Facility Name",
        "State",
        "Fiscal Year",
        "Payment Reduction",
    ),
    metadata_suffixes=("Footnote", "Start Date", "End Date"),
)

# The rate columns that each topic populates in the stacked 2022 archive.
ARCHIVE_METRICS = {
    COMPLICATIONS.topic: ("mort_30_ami", "mort_30_hf", "mort_30_copd", "mort_30_stk"),
    INFECTIONS.topic: ("clabsi_sir", "cauti_sir", "mrsa_sir"),
}

ARCHIVE = Layout(
    "archive_2022",
    "Archive_2022",
    year=2022,
    id_header="Hospital",
    other_required=("Topic",),
    declared_metrics=tuple(
        name for names in ARCHIVE_METRICS.values() for name in names
    ),
    id_prefix="ARCHIVE2022_",
    id_text=in_final_parentheses,
)

# Order sets precedence: ties between equally complete contact records go to the later topic.
TOPICS = (
    COMPLICATIONS,
    INFECTIONS,
    READMISSIONS,
    SPENDING,
    TIMELY_CARE,
    PENALTY_PROGRAM,
)
LONG_TOPICS = tuple(layout for layout in TOPICS if layout.is_long)
SCORED_TOPICS = tuple(layout for layout in TOPICS if layout.primary_metric)
MEASURE_SOURCES = (OUTCOMES, *TOPICS)
ALL_SOURCES = (DIRECTORY, *MEASURE_SOURCES)
# The archive is not part of a rebuild; ``load_archive_snapshot`` adds it to a warehouse.
FACT_SOURCES = (*MEASURE_SOURCES, ARCHIVE)

# The publisher's file name for each extract, with the original spelling preserved.
PUBLISHED_FILES = {
    DIRECTORY.table: "hospital-data.csv",
    OUTCOMES.table: "outcome-of-care-measures.csv",
    COMPLICATIONS.table: "Complications_and_Deaths-Hospital_2026.csv",
    INFECTIONS.table: "Healthcare_Associated_Infections-Hospita_2026.csv",
    READMISSIONS.table: "FY_2026_Hospital_Readmissions_Reduction_Program_Hospital.csv",
    SPENDING.table: "Medicare_Hospital_Spending_Per_Patient-Hospital_2026.csv",
    TIMELY_CARE.table: "Timely_and_Effective_Care-Hospital_2026.csv",
    PENALTY_PROGRAM.table: "FY_2026_HAC_Reduction_Program_Hospital.csv",
}


def get_layout(topic: str) -> Layout:
    for layout in FACT_SOURCES:
        if layout.topic == topic:
            return layout
    raise LookupError(f"Unknown topic {topic!r}.")
