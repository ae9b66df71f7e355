"""Jobs that copy, extend, prune and validate a populated store. To update it in place, also pass it as ``target``."""

from functools import partial, reduce
from itertools import starmap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.operators import changes, ingest, integrity
from trailmill.operators.changes import StoredTables
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.scratch import materialize
from trailmill.schemas import ACTIVITIES, REJECTS, TRACKPOINTS, USERS, literal_table
from trailmill.sources.delivery import open_delivery
from trailmill.sources.store import Store
from trailmill.sources.warehouse import CatalogTables, Warehouse

# In foreign key dependency order, parent tables first.
STORED = (USERS, ACTIVITIES, TRACKPOINTS)


def check_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each primary and foreign key in the store."""
    return integrity.check_keys(*_read_stored_tables(spark, data_dir))


def scan_table(
    spark: SparkSession, data_dir: str, *, name: str = ACTIVITIES.name
) -> DataFrame:
    """Read one of the three stored tables by name."""
    tables = {table.name: table for table in STORED}
    if name not in tables:
        raise ValueError(f"Unknown table {name!r}; the store holds {', '.join(tables)}")
    return Store(spark, data_dir).read(tables[name])


def write_tables(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Rewrite the store clustered for common query patterns, and return each table's row count.

    Activities are sorted by user and start time, and points by activity and recording order. This enables
    Parquet data skipping when filtering by user or activity and makes partial aggregation more effective.
    """
    users, activities, points = _read_stored_tables(spark, data_dir)
    layouts = {
        USERS.name: (users, ["id"]),
        ACTIVITIES.name: (activities, ["user_id", "start_date_time", "id"]),
        TRACKPOINTS.name: (points, ["activity_id", "id"]),
    }
    clustered = {
        name: df.orderBy(*sort_cols) for name, (df, sort_cols) in layouts.items()
    }
    counts = [
        (name, df.count())
        for name, df in Warehouse(spark, target).replace_all(clustered).items()
    ]
    return literal_table(spark, counts, "table_name string, row_count bigint")


def table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that tables can be created, populated, read by name and dropped, using temporary copies of the store.

    Returns one row per stage and table, with whether the table exists in the catalog and its row count.
    """
    store = Store(spark, data_dir)
    catalog = CatalogTables(Warehouse(spark))
    table_states = []

    def record_table_states(stage: str) -> None:
        table_names = catalog.names()
        existing_tables = [table for table in STORED if table.name in table_names]
        counts = dict(
            zip(
                existing_tables,
                run_concurrently(
                    *(catalog.read(table).count for table in existing_tables)
                ),
            )
        )
        table_states.extend(
            (stage, table.name, table in existing_tables, counts.get(table))
            for table in STORED
        )

    catalog.reset(*STORED)
    record_table_states("created")
    run_concurrently(
        *(partial(catalog.insert, table, store.read(table)) for table in STORED)
    )
    record_table_states("filled")
    for table in STORED:
        catalog.create(table)
    record_table_states("created_again")
    for table in reversed(STORED):
        catalog.drop(table, if_exists=False)
    record_table_states("dropped")
    return literal_table(
        spark,
        table_states,
        "stage string, table_name string, is_listed boolean, row_count bigint",
    )


def append_with_ids(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Append uploaded points to the target's copy of the trackpoints, continuing its id sequence, and return them."""
    store = Store(spark, data_dir)
    warehouse = Warehouse(spark, target)
    after_id = changes.last_id(warehouse.adopt(store, TRACKPOINTS))
    points = warehouse.append(
        TRACKPOINTS.name, changes.feed_to_trackpoints(store.feed, after_id)
    )
    return points.filter(F.col("id") > after_id)


def merge_users(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Upsert a delivery's users and their ``has_labels`` flags, so that merged activities are not orphaned.

    No users are deleted, and the other tables are unchanged. ``user_actions`` records the inserts and updates.
    """
    delivery = open_delivery(spark, delivery_dir or data_dir)
    incoming_users = ingest.build_users(delivery.user_dirs, delivery.labeled_ids)
    merged = materialize(
        changes.merge_users(Store(spark, data_dir).users, incoming_users)
    )
    tables = {
        USERS.name: merged.drop("action"),
        "user_actions": merged.drop("has_labels").filter("action != 'kept'"),
    }
    with Warehouse(spark, target).draft() as draft:
        users, actions = draft.replace_all(tables).values()
    return users.join(actions, "id", "left").fillna({"action": "kept"})


def merge_delivery(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    target: str | None = None,
    max_lines: int = ingest.MAX_DATA_LINES,
) -> DataFrame:
    """Upsert a new delivery into the stored activities and points without rereading earlier deliveries.

    A redelivered recording replaces the stored one but keeps its transportation mode. ``merge_actions`` and
    ``rejects`` record the changes and rejected input. Returns every activity with its point count and merge action.
    """
    store = Store(spark, data_dir)
    warehouse = Warehouse(spark, target)
    lines = ingest.parse_lines(
        open_delivery(spark, delivery_dir or data_dir), max_lines
    )
    with ingest.scan_tracks(lines) as scan, warehouse.draft() as draft:
        merged, new_points = run_concurrently(
            lambda: materialize(
                changes.merge_activities(store.activities, scan.activities())
            ),
            lambda: scan.trackpoints(after_id=changes.last_id(store.points)),
        )
        written = draft.replace_all(
            {
                ACTIVITIES.name: merged.drop("action"),
                TRACKPOINTS.name: changes.merge_points(
                    store.points, scan.activities(), new_points
                ),
                REJECTS.name: scan.rejects(),
                "merge_actions": merged.select("id", "action").filter(
                    F.col("action") != "kept"
                ),
            }
        )
    return (
        changes.with_point_counts(written[ACTIVITIES.name], written[TRACKPOINTS.name])
        .withColumnRenamed("activity_id", "id")
        .join(written["merge_actions"], "id", "left")
        .fillna({"action": "kept"})
    )


def purge_departed_users(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Cascade-delete users missing from the delivery, and count the rows deleted from each table.

    The three tables are published atomically. If the number of orphaned rows would increase,
    ``IntegrityError`` is raised and the existing store is left unchanged.
    """
    warehouse = Warehouse(spark, target)
    tables_before = _read_stored_tables(spark, data_dir)
    purged_tables = changes.drop_deleted_users(
        tables_before, open_delivery(spark, delivery_dir or data_dir).user_dirs
    )
    baseline_violations, *counts_before = run_concurrently(
        lambda: integrity.violation_counts(
            integrity.check_foreign_keys(*tables_before)
        ),
        *(df.count for df in tables_before),
    )
    with warehouse.draft() as draft:
        tables_after = list(
            draft.replace_all(
                {table.name: df for table, df in zip(STORED, purged_tables)}
            ).values()
        )
        checks = integrity.check_foreign_keys(*tables_after)
        _, *counts_after = run_concurrently(
            lambda: integrity.enforce_key_constraints(checks, baseline_violations),
            *(df.count for df in tables_after),
        )
    counts = [
        (table.name, old, old - new, new)
        for table, old, new in zip(STORED, counts_before, counts_after)
    ]
    return literal_table(
        spark,
        counts,
        "table_name string, rows_before bigint, rows_deleted bigint, rows_after bigint",
    )


def publish_checked_store(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Quarantine orphaned rows, validate key constraints and publish the three tables atomically.

    Orphaned rows are written with all their columns to ``quarantined_activities`` and ``quarantined_trackpoints``.
    If an id is null or duplicated, ``IntegrityError`` is raised and the existing store is left unchanged.
    Returns each row's status in ``verdict``.
    """
    users, activities, points = _read_stored_tables(spark, data_dir)
    tables = {USERS.name: users}
    for table, classified in zip(
        STORED[1:], integrity.with_orphan_status(users, activities, points)
    ):
        tables[table.name] = classified.filter("verdict IS NULL").drop("verdict")
        tables[f"quarantined_{table.name}"] = classified.filter("verdict IS NOT NULL")
    with Warehouse(spark, target).draft() as draft:
        written = draft.replace_all(tables)
        integrity.enforce_key_constraints(
            integrity.check_keys(*(written[table.name] for table in STORED))
        )

    def select_row_status(name: str, df: DataFrame) -> DataFrame:
        source_table = name.removeprefix("quarantined_")
        status = F.lit("published") if source_table == name else F.col("verdict")
        return df.select(F.lit(source_table), F.col("id").cast("string"), status)

    return reduce(DataFrame.union, starmap(select_row_status, written.items())).toDF(
        "table_name", "row_id", "verdict"
    )


def _read_stored_tables(spark: SparkSession, data_dir: str) -> StoredTables:
    return StoredTables(*map(Store(spark, data_dir).read, STORED))
