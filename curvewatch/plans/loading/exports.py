"""Export the three datasets as a document collection or a relational database."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from curvewatch.operators.ordering import add_global_row_number
from curvewatch.operators.partitioning import (
    encode_strings,
    reserve_lookup_memory,
    repartition_for_join,
    estimate_shuffle_partitions,
)
from curvewatch.operators.reshape import union_by_name
from curvewatch.plans.loading.audits import country_name_audit
from curvewatch.sources.cases import case_days, read_cases
from curvewatch.sources.measures import read_measures, typed_measure_columns
from curvewatch.sources.mobility import (
    SUB_REGIONS,
    area_columns,
    mobility_rows,
    national_rows,
    read_mobility,
)
from curvewatch.sources.stored import TransactionalTable, store
from curvewatch.sources.workspace import checkpoint, resolve_output_root

PLACE_COLUMNS = ("country", *SUB_REGIONS)

_CASE_VALUE_COLUMNS = ("continent", "new_cases", "total_cases", "total_tests")
_RECORD_TYPES = ("case", "measure", "mobility")
_COUNTRY_RENAMES = {"location": "country", "country_region": "country"}


def export_country_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one JSON document per country name, with sorted arrays of its cases, measures and national mobility.

    Duplicate elements are shuffled as one row with a count, and expanded only in the final document.
    """
    sources = {
        "cases": case_days(read_cases(spark, data_dir), *_CASE_VALUE_COLUMNS),
        "measures": read_measures(spark, data_dir).select(typed_measure_columns()),
        "mobility": national_rows(read_mobility(spark, data_dir)).drop(*SUB_REGIONS),
    }

    def count_elements(name: str, df: DataFrame) -> DataFrame:
        element = struct(*df.drop("country").columns).alias("element")
        counts = df.groupBy(*df.columns).agg(count("*").cast("int").alias("n"))
        return counts.select("country", struct(element, "n").alias(name))

    def collect_elements(name: str) -> Column:
        sorted_entries = sort_array(collect_list(name))
        return flatten(
            transform(sorted_entries, lambda x: array_repeat(x["element"], x["n"]))
        ).alias(name)

    elements = union_by_name(
        *[
            count_elements(name, df.withColumnsRenamed(_COUNTRY_RENAMES))
            for name, df in sources.items()
        ]
    )
    return store(
        elements.groupBy("country").agg(*map(collect_elements, sources)),
        output_dir,
        "country_documents",
        "json",
    )


def build_place_database(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a hierarchical ``places`` dimension and the case, measure and mobility fact tables that reference it.

    Misspelled countries map to the location suggested by ``country_name_audit``. Every assigned ID is retained in
    ``place_ids``, so surrogate keys are stable across runs. Returns the places with their fact row counts.
    """
    root = resolve_output_root(spark, output_dir)
    reports, measures, mobility = (
        read(spark, data_dir) for read in (read_cases, read_measures, read_mobility)
    )
    name_dfs = [
        reports.select("location"),
        measures.select("country"),
        mobility.select(area_columns()),
    ]
    suggestions = (
        country_name_audit(spark, data_dir)
        .select(col("name").alias("country"), "suggestion")
        .distinct()
    )
    place = _place(coalesce("suggestion", "country"), *map(col, SUB_REGIONS))
    place_mapping = checkpoint(
        union_by_name(
            *[
                _with_place_struct(df).withColumn("kind", lit(kind))
                for kind, df in zip(_RECORD_TYPES, name_dfs)
            ]
        )
        .distinct()
        .select("kind", "spelling", "spelling.*")
        .join(suggestions, "country", "left")
        .select(
            "kind",
            _place_join_key(col("spelling")).alias("spelling"),
            place.alias("place"),
        )
    )
    place_ids = _assign_place_ids(
        TransactionalTable(spark, f"{root}/place_ids"), _with_ancestors(place_mapping)
    )
    parents = place_ids.toDF("parent", "parent_id")
    hierarchy = place_ids.withColumn("parent", _parent_place(col("place"))).join(
        parents, "parent", "left"
    )
    places = store(hierarchy.select("place.*", "place_id", "parent_id"), root, "places")

    id_lookup = checkpoint(place_mapping.join(place_ids, "place").drop("place"))
    ids_by_kind = {
        kind: id_lookup.filter(col("kind") == kind).drop("kind")
        for kind in _RECORD_TYPES
    }
    measure_rows = _with_place_struct(measures.select(typed_measure_columns()))
    measure_rows = measure_rows.withColumn("spelling", _place_join_key(col("spelling")))
    # Daily rows per place are bounded by the date range, but measures are not, so let Spark handle skew in their join.
    with reserve_lookup_memory(spark):
        facts = {
            "case": _join_place_ids(_cases_by_place_key(reports), ids_by_kind["case"]),
            "measure": ids_by_kind["measure"].join(measure_rows, "spelling", "right"),
            "mobility": _join_place_ids(
                _mobility_by_place_key(mobility), ids_by_kind["mobility"]
            ),
        }
    for kind, fact_df in facts.items():
        counts = checkpoint(
            store(fact_df.drop("spelling"), root, f"{kind}_facts")
            .groupBy("place_id")
            .count()
        )
        if not counts.join(places, "place_id", "left_anti").isEmpty():
            raise ValueError(
                f"{root}/{kind}_facts refers to a place that is not stored"
            )
        places = places.join(counts, "place_id", "left").select(
            *places.columns, coalesce("count", lit(0)).alias(f"n_{kind}_rows")
        )
    return places


def _place(*names: Column) -> Column:
    """Build a place struct with null for absent sub-regions. Unlike top-level nulls, null fields compare equal."""
    padded = [*names, lit(None), lit(None)]
    return struct(
        *[
            name.cast("string").alias(field)
            for name, field in zip(padded, PLACE_COLUMNS)
        ]
    )


def _parent_place(place: Column) -> Column:
    country, region, district = (place[field] for field in PLACE_COLUMNS)
    return when(district.isNotNull(), _place(country, region)).when(
        region.isNotNull(), _place(country)
    )


def _with_place_struct(df: DataFrame) -> DataFrame:
    """Replace the place name columns with a single ``spelling`` struct."""
    df = df.withColumnsRenamed(_COUNTRY_RENAMES)
    return df.withColumn(
        "spelling", _place(*[col(name) for name in PLACE_COLUMNS if name in df.columns])
    ).drop(*PLACE_COLUMNS)


def _place_join_key(place: Column) -> Column:
    """Encode a place as a non-null string that serves as both partition key and join key."""
    return encode_strings(*[place[field] for field in PLACE_COLUMNS])


def _cases_by_place_key(reports: DataFrame) -> DataFrame:
    """Return ``case_days`` keyed by ``spelling``. Large inputs are partitioned by that key during deduplication."""
    keyed = reports.withColumn("location", _place_join_key(_place(col("location"))))
    return case_days(keyed, *_CASE_VALUE_COLUMNS).withColumnRenamed(
        "location", "spelling"
    )


def _mobility_by_place_key(reports: DataFrame) -> DataFrame:
    """Return ``mobility_rows`` keyed and partitioned as in ``_cases_by_place_key``.

    The key already encodes the sub-regions, so their columns only need to distinguish empty strings from nulls.
    """
    empty_markers = {name: when(col(name) == "", "") for name in SUB_REGIONS}
    keyed = reports.withColumns(
        {"country_region": _place_join_key(_place(*area_columns()))} | empty_markers
    )
    df = mobility_rows(keyed, by=["country_region"])
    return df.drop(*SUB_REGIONS).withColumnRenamed("country_region", "spelling")


def _join_place_ids(df: DataFrame, id_lookup: DataFrame) -> DataFrame:
    """Join place IDs onto daily rows.

    Large inputs use a shuffled hash join, which reuses their partitioning and avoids a sort. Each task holds only
    the IDs for its own join keys.
    """
    if estimate_shuffle_partitions(df):
        id_lookup = id_lookup.hint("shuffle_hash")
    return id_lookup.join(repartition_for_join(df, ["spelling"]), "spelling", "right")


def _with_ancestors(places: DataFrame) -> DataFrame:
    place = col("place")
    hierarchy = array(place, _parent_place(place), _place(place["country"]))
    return places.select(explode(array_compact(hierarchy)).alias("place")).distinct()


def _assign_place_ids(registry: TransactionalTable, places: DataFrame) -> DataFrame:
    """Return each ``place`` with its ``place_id``, registering new places with the next sequential IDs."""
    new_places, max_id = places, 0
    if registry.exists():
        new_places = places.join(registry.read(), "place", "left_anti")
        max_id = registry.read().agg(F.max("place_id")).first()[0] or 0
    numbered = add_global_row_number(new_places, ["place"], "place_id")
    if not registry.exists() or not numbered.isEmpty():
        registry.append(numbered.withColumn("place_id", col("place_id") + max_id))
    return registry.read().join(places, "place", "left_semi")
