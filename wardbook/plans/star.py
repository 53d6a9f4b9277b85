"""A common interface to the star schema, whether derived from raw extracts or read from a warehouse."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardbook.operators.columns import create_empty_df, union_all
from wardbook.operators.reshape import conditional_aggregates, melt
from wardbook.plans.catalog import measures_of
from wardbook.plans.facts import (
    delivered_facts,
    get_raw_flags,
    build_colocated_facts,
    build_deduplicated_facts,
    get_deduplicated_flags,
    get_reporting_hospitals,
)
from wardbook.plans.hospitals import (
    build_directory_records,
    build_hospital_dimension,
    get_known_hospital_ids,
)
from wardbook.schema import FACTS, HOSPITALS, MEASURES, PAYMENT_REDUCTION, TableSchema
from wardbook.sources.extracts import Extract, Extracts
from wardbook.sources.layouts import (
    DIRECTORY,
    FACT_SOURCES,
    MEASURE_SOURCES,
    OUTCOMES,
    PENALTY_PROGRAM,
    Layout,
)
from wardbook.storage.scratch import materialize
from wardbook.storage.warehouse import Warehouse

Sources = Sequence[Layout] | None
MeasureIds = Collection[str] | None

_CATEGORY_COLUMNS = ("facility_id", "hospital_type", "hospital_ownership")


def extract_topic(measure_id: Column) -> Column:
    """Derive the topic from a measure id's prefix. Stored facts are partitioned by topic."""
    return F.coalesce(
        *[
            F.when(measure_id.startswith(layout.measure_prefix), layout.topic)
            for layout in FACT_SOURCES
        ]
    )


def has_era_flag() -> Column:
    """Return a predicate that excludes hospital rows stored only for the referential integrity of archive facts."""
    return (F.col("in_2011_data") == 1) | (F.col("in_2026_data") == 1)


def _filter_measures(df: DataFrame, measure_ids: MeasureIds) -> DataFrame:
    return (
        df
        if measure_ids is None
        else df.where(F.col("measure_id").isin(sorted(measure_ids)))
    )


def measure_conditions(measure_cols: Mapping[str, str]) -> dict[str, Column]:
    """Map each output column name to a predicate that selects its measure's facts."""
    return {
        name: F.col("measure_id") == measure_id
        for name, measure_id in measure_cols.items()
    }


class Star(ABC):
    """Star schema tables as lazy DataFrames. Filtering by measure reads only the relevant topics."""

    sources: Sequence[Layout]

    @property
    @abstractmethod
    def hospitals(self) -> DataFrame:
        """The hospital dimension, with one row per facility in the 2011 or 2026 data."""

    @property
    @abstractmethod
    def hospital_ids(self) -> DataFrame:
        """The ids and era flags of ``hospitals``, which are much cheaper to compute than the full dimension."""

    @property
    @abstractmethod
    def categories(self) -> DataFrame:
        """Type and ownership by facility, covering at least the hospitals that have either."""

    @property
    @abstractmethod
    def payment_reduction(self) -> DataFrame:
        """The penalty flag of each hospital in the program."""

    @abstractmethod
    def measures(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        """Return each measure's name, topic and year, optionally filtered by source or measure id."""

    @abstractmethod
    def facts(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        """Return facts with their ``topic``, optionally filtered by source or measure id."""

    @abstractmethod
    def listed_in(self, source: Layout) -> DataFrame:
        """Return the ids of hospitals with any fact from ``source``, including facts with null values."""

    @abstractmethod
    def reporting_in(self, sources: Sources) -> DataFrame:
        """Return ``facility_id`` and ``topic`` pairs with a non-null value in ``sources``. May contain duplicates."""

    @abstractmethod
    def _pivot(self, measure_cols: Mapping[str, str]) -> DataFrame:
        """Pivot the measures into columns for every id that lists any of them, including unknown hospitals."""

    def facts_to_store(self, source: Layout) -> DataFrame:
        """Return all ``facts`` of a source, partitioned for writing. This may require a scan of its ids."""
        return self.facts([source])

    def values(self, measure_ids: MeasureIds = None) -> DataFrame:
        """Return ``facility_id``, ``measure_id`` and ``value`` for facts with a non-null value."""
        facts_df = self.facts(measure_ids=measure_ids)
        return facts_df.where("value IS NOT NULL").select(
            "facility_id", "measure_id", "value"
        )

    def profiles(
        self, measure_cols: Mapping[str, str], *, complete: bool = False
    ) -> DataFrame:
        """Return one row per hospital that reports any of the given measures, or all of them if ``complete``."""
        wide_df = self._pivot(measure_cols).dropna(
            how="any" if complete else "all", subset=list(measure_cols)
        )
        # Only the 2011 outcomes contain orphan ids; a value from any other source implies a known hospital.
        implies_known_id = [
            not OUTCOMES.owns(measure_id) for measure_id in measure_cols.values()
        ]
        all_ids_known = any(implies_known_id) if complete else all(implies_known_id)
        return (
            wide_df
            if all_ids_known
            else wide_df.join(self.hospital_ids, "facility_id", "left_semi")
        )

    def hospitals_with(
        self, measure_cols: Mapping[str, str], how: str = "inner"
    ) -> DataFrame:
        """Join hospitals to the pivoted measures. A left join also keeps hospitals that list none of them."""
        return self.hospitals.join(self._pivot(measure_cols), "facility_id", how)

    def hospital_values(
        self, measure_ids: Collection[str], *attributes: str
    ) -> DataFrame:
        """Return ``values`` with hospital attributes, joining once per hospital rather than once per value."""
        measure_cols = {
            f"_value_{i}": measure_id
            for i, measure_id in enumerate(dict.fromkeys(measure_ids))
        }
        row_specs = [
            (measure_id, F.col(name)) for name, measure_id in measure_cols.items()
        ]
        values_df = melt(
            self.hospitals_with(measure_cols),
            ["facility_id", *attributes],
            ["measure_id", "value"],
            row_specs,
        )
        return values_df.where("value IS NOT NULL")

    def table(self, table: TableSchema) -> DataFrame:
        """Return one of the four tables with exactly its declared columns."""
        if table is FACTS:
            return FACTS.conform(self.facts())
        if table is HOSPITALS:
            return self.hospitals
        return self.measures() if table is MEASURES else self.payment_reduction

    def _narrowed(self, sources: Sources, measure_ids: MeasureIds) -> list[Layout]:
        """Prune the requested sources to those that can contain a requested measure."""
        requested = [
            layout for layout in self.sources if sources is None or layout in sources
        ]
        return [
            layout
            for layout in requested
            if measure_ids is None or any(map(layout.owns, measure_ids))
        ]


class DerivedStarSchema(Star):
    """A star schema computed lazily from the raw extracts; nothing is persisted."""

    sources = MEASURE_SOURCES

    def __init__(self, extracts: Extracts):
        self.extracts = extracts

    @cached_property
    def hospitals(self) -> DataFrame:
        return build_hospital_dimension(self.extracts)

    @cached_property
    def hospital_ids(self) -> DataFrame:
        return get_known_hospital_ids(self.extracts)

    @cached_property
    def categories(self) -> DataFrame:
        return build_directory_records(self.extracts[DIRECTORY]).select(
            *_CATEGORY_COLUMNS
        )

    @cached_property
    def payment_reduction(self) -> DataFrame:
        return get_deduplicated_flags(self.extracts[PENALTY_PROGRAM])

    def measures(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        return _filter_measures(
            self._union(measures_of, sources, measure_ids, MEASURES.ddl), measure_ids
        )

    def facts(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        def build_facts(extract: Extract) -> DataFrame:
            return self._of_hospitals(
                extract,
                build_deduplicated_facts(extract, measure_ids).drop("row_no", "metric"),
            )

        return self._union(
            build_facts, sources, measure_ids, f"{FACTS.ddl}, topic string"
        )

    def facts_to_store(self, source: Layout) -> DataFrame:
        extract = self.extracts[source]
        return build_colocated_facts(
            extract, partial(self._of_hospitals, extract)
        ).drop("row_no", "metric")

    def listed_in(self, source: Layout) -> DataFrame:
        extract = self.extracts[source]
        df = extract.keyed_rows if extract.metrics else extract.rows.limit(0)
        return self._of_hospitals(extract, df.select("facility_id").distinct())

    def reporting_in(self, sources: Sources) -> DataFrame:
        def get_reporting_ids(extract: Extract) -> DataFrame:
            hospitals_df = self._of_hospitals(extract, get_reporting_hospitals(extract))
            return hospitals_df.withColumn("topic", F.lit(extract.layout.topic))

        return self._union(
            get_reporting_ids, sources, None, "facility_id string, topic string"
        )

    def table(self, table: TableSchema) -> DataFrame:
        return (
            build_hospital_dimension(self.extracts, whole=True)
            if table is HOSPITALS
            else super().table(table)
        )

    def _pivot(self, measure_cols: Mapping[str, str]) -> DataFrame:
        """Deduplicate and pivot in one aggregation, so that only a single shuffle is needed."""
        measure_ids = sorted(set(measure_cols.values()))
        facts_df = self._union(
            partial(delivered_facts, measure_ids=measure_ids),
            None,
            measure_ids,
            f"{FACTS.ddl}, row_no bigint",
        )
        pivot_aggs = conditional_aggregates(
            partial(F.min_by, "value"),
            F.col("row_no"),
            measure_conditions(measure_cols),
        )
        return (
            facts_df.where("facility_id IS NOT NULL")
            .groupBy("facility_id")
            .agg(*pivot_aggs)
        )

    def _of_hospitals(self, extract: Extract, df: DataFrame) -> DataFrame:
        """Drop orphan ids that appear only in the 2011 outcomes.

        Uses an inner join because a semi join would be pushed below the aggregation, where the key may be skewed.
        """
        if extract.layout is not OUTCOMES:
            return df
        return df.join(self.hospital_ids.select("facility_id"), "facility_id")

    def _union(
        self,
        transform: Callable[[Extract], DataFrame],
        sources: Sources,
        measure_ids: MeasureIds,
        schema: str,
    ) -> DataFrame:
        extracts = self.extracts.each(self._narrowed(sources, measure_ids))
        return (
            union_all(map(transform, extracts))
            if extracts
            else create_empty_df(self.extracts.spark, schema)
        )


class LoadingStarSchema(DerivedStarSchema):
    """A derived star schema that materializes the hospital ids once for reuse across job steps."""

    def __init__(self, extracts: Extracts):
        super().__init__(extracts)
        self._deriving = threading.Lock()

    @property
    def hospital_ids(self) -> DataFrame:
        with self._deriving:
            return self._stored_ids

    @cached_property
    def _stored_ids(self) -> DataFrame:
        return materialize(get_known_hospital_ids(self.extracts))


class RawStarSchema(DerivedStarSchema):
    """A star schema with all raw facts and flags, including rows with duplicate or null keys."""

    @property
    def payment_reduction(self) -> DataFrame:
        return get_raw_flags(self.extracts[PENALTY_PROGRAM]).drop("row_no")

    def facts(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        build_facts = partial(delivered_facts, measure_ids=measure_ids)
        return self._union(
            build_facts, sources, measure_ids, f"{FACTS.ddl}, topic string"
        ).drop("row_no", "metric")

    def facts_to_store(self, source: Layout) -> DataFrame:
        return self.facts([source])


class PublishedStarSchema(Star):
    """A star schema read from a single warehouse release."""

    sources = FACT_SOURCES

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    @property
    def hospitals(self) -> DataFrame:
        return self.warehouse.read(HOSPITALS.name).where(has_era_flag())

    @property
    def hospital_ids(self) -> DataFrame:
        return self.hospitals.select("facility_id", "in_2011_data", "in_2026_data")

    @property
    def categories(self) -> DataFrame:
        return self.hospitals.select(*_CATEGORY_COLUMNS)

    @property
    def payment_reduction(self) -> DataFrame:
        return self.warehouse.read(PAYMENT_REDUCTION.name)

    def measures(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        topics = [layout.topic for layout in self._narrowed(sources, measure_ids)]
        return _filter_measures(
            self.warehouse.read(MEASURES.name).where(F.col("topic").isin(topics)),
            measure_ids,
        )

    def facts(
        self, sources: Sources = None, measure_ids: MeasureIds = None
    ) -> DataFrame:
        facts_df = self.warehouse.read(
            FACTS.name,
            [layout.topic for layout in self._narrowed(sources, measure_ids)],
        )
        return _filter_measures(facts_df, measure_ids).withColumn(
            "topic", extract_topic(F.col("measure_id"))
        )

    def listed_in(self, source: Layout) -> DataFrame:
        return self.facts([source]).select("facility_id").distinct()

    def reporting_in(self, sources: Sources) -> DataFrame:
        return (
            self.facts(sources)
            .where("value IS NOT NULL")
            .select("facility_id", "topic")
        )

    def table(self, table: TableSchema) -> DataFrame:
        return self.warehouse.read(table.name)

    def _pivot(self, measure_cols: Mapping[str, str]) -> DataFrame:
        facts_df = self.facts(measure_ids=sorted(set(measure_cols.values())))
        return facts_df.groupBy("facility_id").agg(
            *conditional_aggregates(
                F.max, F.col("value"), measure_conditions(measure_cols)
            )
        )


StarSource = str | Star


def open_star(spark: SparkSession, source: StarSource) -> Star:
    """Open a star schema from a warehouse directory, a raw extract directory or an existing ``Star``."""
    if isinstance(source, Star):
        return source
    warehouse = Warehouse(spark, source)
    return (
        PublishedStarSchema(warehouse)
        if warehouse.release
        else DerivedStarSchema(Extracts.in_folder(spark, source))
    )
