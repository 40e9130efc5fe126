"""The paper store: papers with their authors and journals, and weekly keywords.

Three plain Parquet tables under the store's folder:

- ``papers``: one row for each paper with its authors and journals inside it, so a
  paper is never seen without them; partitioned by landing run and week;
- ``keywords``: partitioned by week;
- ``landings``: a log of the landing runs whose papers are all stored.

Writes replace whole partitions with Spark's dynamic overwrite. Readers take logged
landings only: what a broken write leaves behind is never read, and its retry writes
the same partitions again. A store has one writer at a time and any number of readers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.fields import week_start

PAPER_COLUMNS = schemas.PAPER.fieldNames()
KEYWORD_COLUMNS = schemas.KEYWORD.fieldNames()
KEY = ["api_name", "api_id"]
#: The landing run that stands for the earlier loader's tables.
EARLIER = 0
TABLES = {"papers": (schemas.STORE_PAPER, ["landing_id", "week_start_date"]),
          "keywords": (schemas.KEYWORD, ["week_start_date"]),
          "landings": (schemas.LANDING_LOG, [])}


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


@dataclass(frozen=True)
class PaperStore:
    """A store rooted at a folder on shared storage."""

    root: str

    def _path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def _read(self, spark: SparkSession, table: str) -> DataFrame:
        schema = TABLES[table][0]
        return spark.read.schema(schema).parquet(self._path(table)).select(*schema.fieldNames())

    def _write(self, rows: DataFrame, table: str, mode: str = "dynamic") -> None:
        """Write ``rows`` in place of the partitions they fall in, or (``static``) of the whole table."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
            *TABLES[table][1]).parquet(self._path(table))

    def create(self, spark: SparkSession) -> PaperStore:
        """Create the tables that are absent, empty (idempotent)."""
        for table, (schema, _) in TABLES.items():
            if not _exists(spark, self._path(table)):
                self._write(spark.createDataFrame([], schema), table, "static")
        return self

    def row_counts(self, spark: SparkSession) -> dict[str, int]:
        """Rows of the tables ``paper``, ``author``, ``journal`` and ``keyword``."""
        stored = self._stored(spark).agg(
            F.count_if("is_paper"), F.sum(F.size("authors")), F.sum(F.size("journals"))).first()
        return dict(zip(("paper", "author", "journal", "keyword"),
                        (*(n or 0 for n in stored), self.keywords(spark).count())))

    def reset(self, spark: SparkSession) -> dict[str, int]:
        """Drop all rows with their files and leave the tables empty; returns the rows each had.

        The log goes first, so that a reset that breaks off shows no paper either.
        """
        dropped = self.create(spark).row_counts(spark)
        for table in reversed(TABLES):
            self._write(spark.createDataFrame([], TABLES[table][0]), table, "static")
        return dropped

    # -- landings -------------------------------------------------------------
    def landings(self, spark: SparkSession) -> DataFrame:
        """The log: one row for each landing run and source that is stored."""
        return self._read(spark, "landings")

    def known_landings(self, spark: SparkSession) -> set[int]:
        """The stored landing runs: a few for each week."""
        return {r.landing_id for r in self.landings(spark).select("landing_id").distinct().collect()}

    def log_landings(self, rows: DataFrame) -> None:
        """Add ``rows`` to the log in one file, so that all show at once."""
        rows.select(*schemas.LANDING_LOG.fieldNames()).coalesce(1).write.mode("append").parquet(self._path("landings"))

    # -- papers ---------------------------------------------------------------
    def _stored(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "papers").where(F.col("landing_id").isin(*self.known_landings(spark)))

    def paper_rows(self, spark: SparkSession) -> DataFrame:
        """Nested papers with their week and landing run (null for the earlier loader's)."""
        return self._stored(spark).where("is_paper").select(
            *PAPER_COLUMNS, "authors", "journals", F.nullif("landing_id", F.lit(EARLIER)).alias("landing_id"),
            "week_start_date")

    def papers(self, spark: SparkSession) -> DataFrame:
        """Flat paper table."""
        return self._stored(spark).where("is_paper").select(*PAPER_COLUMNS)

    def authors(self, spark: SparkSession) -> DataFrame:
        """Flat author table: one row for each entry, nulls and repeats kept."""
        return self._stored(spark).select(*KEY, F.explode("authors").alias("name"))

    def journals(self, spark: SparkSession) -> DataFrame:
        """Flat journal table: one row for each entry."""
        return self._stored(spark).select(*KEY, F.inline("journals"))

    def child_counts(self, spark: SparkSession) -> DataFrame:
        """Every paper with its numbers of author and journal rows (repeats counted)."""
        return self.paper_rows(spark).select(*PAPER_COLUMNS, F.size("authors").cast("long").alias("n_authors"),
                                             F.size("journals").cast("long").alias("n_journals"))

    def _replace(self, rows: DataFrame, emptied: DataFrame) -> None:
        """Write papers in place of their partitions, and of those in ``emptied`` that they don't fill.

        Spark only replaces partitions that get a row, so each emptied one gets a row
        that is no paper and has no children. Rebalancing keeps a landing's week in few
        files and splits a heavy one over several tasks.
        """
        marks = emptied.select("landing_id", "week_start_date").distinct()
        marks = marks.select(*(F.col(f.name) if f.name in marks.columns else F.lit(None).cast(f.dataType).alias(f.name)
                               for f in schemas.STORE_PAPER)).fillna(False, ["is_paper"])
        blank = {c: F.coalesce(c, F.array().cast(schemas.STORE_PAPER[c].dataType)) for c in ("authors", "journals")}
        self._write(rows.select(*schemas.STORE_PAPER.fieldNames()).unionByName(marks).withColumns(blank)
                    .hint("rebalance", "landing_id", "week_start_date"), "papers")

    def add_papers(self, papers: DataFrame, runs: Mapping[int, str | None], log: DataFrame | None = None) -> None:
        """Add nested papers (with authors, journals and landing_id) of these landing runs, then log the runs.

        ``runs`` maps each run to its source. ``log`` has the new log rows; without it, runs
        that are new are logged without an account of their records. Partitions of a new
        run that a broken write left are replaced; those of a known one keep their papers.
        """
        spark = papers.sparkSession
        ids = set(runs)
        known = self.known_landings(spark)
        rows = papers.withColumn("week_start_date", week_start("published_date"))
        if "is_paper" not in rows.columns:
            rows = rows.withColumn("is_paper", F.lit(True))
        rows = rows.select(*schemas.STORE_PAPER.fieldNames())
        place = F.struct("landing_id", "week_start_date").alias("place")
        if ids & known:
            touched = rows.select(place).distinct()
            older = self._read(spark, "papers").where(F.col("landing_id").isin(*(ids & known)))
            rows = rows.unionByName(older.withColumn("place", place).join(touched, "place", "left_semi").drop("place"))
        self._replace(rows, self._read(spark, "papers").where(F.col("landing_id").isin(*(ids - known))))
        if ids - known:
            self.log_landings(log or spark.createDataFrame(
                [(i, runs[i], *[None] * 5) for i in sorted(ids - known)], schemas.LANDING_LOG))

    def add_earlier_tables(self, papers: DataFrame, authors: DataFrame, journals: DataFrame) -> None:
        """Add an earlier loader's flat tables; children without a paper are kept, too."""
        self.add_papers(nest_children(papers, authors, journals, how="full"), {EARLIER: None})

    def delete_papers(self, spark: SparkSession, keys: DataFrame) -> None:
        """Delete the papers with these keys and all their authors and journals.

        Only partitions that hold such rows are rewritten. Keyword rows stay as they are.
        """
        gone = keys.select(*KEY).distinct()
        place = F.struct("landing_id", "week_start_date")
        # At most one row for each landing run and week.
        hit = self._stored(spark).join(gone, KEY, "left_semi").select("landing_id", "week_start_date").distinct().collect()
        if hit:
            emptied = spark.createDataFrame(hit, "landing_id long, week_start_date date")
            rows = self._stored(spark).where(F.col("landing_id").isin(*{r.landing_id for r in hit}))
            kept = rows.withColumn("place", place).join(F.broadcast(emptied.select(place.alias("place"))), "place",
                                                        "left_semi").join(gone, KEY, "left_anti")
            self._replace(kept, emptied)

    def correct_papers(self, spark: SparkSession, papers: DataFrame) -> None:
        """Give stored papers the title, doi, date and publisher that ``papers`` has for them.

        ``before``, a struct of the old values, tells apart papers that share a key. Authors, journals and the landing run stay. Only partitions that such papers leave
        or enter are rewritten, in one write.
        """
        fields = [c for c in PAPER_COLUMNS if c not in KEY]
        row = [*KEY, "before"]
        new = papers.select(*KEY, F.struct(*(F.col("before")[c].alias(c) for c in fields)).alias("before"),
                            F.struct(*fields).alias("new")).dropDuplicates(row)
        stored = self._stored(spark).withColumn("before", F.struct(*fields))
        weeks = F.array("week_start_date", week_start("new.published_date"))
        # At most one row for each landing run and week.
        places = (stored.where("is_paper").join(new, row)
                  .select("landing_id", F.explode(weeks).alias("week_start_date")).distinct().collect())
        if places:
            touched = spark.createDataFrame(places, "landing_id long, week_start_date date")
            place = F.struct("landing_id", "week_start_date")
            rows = stored.withColumn("place", place).join(
                F.broadcast(touched.select(place.alias("place"))), "place", "left_semi").join(new, row, "left")
            is_new = F.col("is_paper") & F.col("new").isNotNull()
            pick = {c: F.when(is_new, F.col("new")[c]).otherwise(F.col(c)) for c in fields}
            week = F.when(is_new, week_start("new.published_date")).otherwise(F.col("week_start_date"))
            self._replace(rows.withColumns(pick | {"week_start_date": week}), touched)

    # -- keywords -------------------------------------------------------------
    def keywords(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "keywords").where("word is not null")

    def write_keywords(self, spark: SparkSession, rows: DataFrame, mode: str = "replace",
                       weeks: Iterable[dt.date] = ()) -> None:
        """Store keyword rows by week.

        ``replace`` replaces every week that has new rows (other weeks are untouched),
        and those of ``weeks`` even where they have none, so that they lose their old
        rows. ``ignore`` keeps existing (week, word) rows and adds only new keys, as a
        constraint-checked insert would.
        """
        if mode not in ("replace", "ignore"):
            raise ValueError(f"unknown keyword write mode {mode!r}")
        rows = rows.select(*[F.col(c).cast(schemas.KEYWORD[c].dataType) for c in KEYWORD_COLUMNS])
        if mode == "ignore":
            older = self.keywords(spark).join(rows.select("week_start_date").distinct(), "week_start_date", "left_semi")
            rows = rows.join(older, ["week_start_date", "word"], "left_anti").select(*KEYWORD_COLUMNS) \
                .unionByName(older.select(*KEYWORD_COLUMNS))
        # Spark only replaces partitions that get a row: an emptied week gets one without a word.
        marks = spark.createDataFrame([(w, None, None, None, None) for w in weeks], schemas.KEYWORD)
        # A week holds at most a few hundred rows per phrase length, so one task
        # (and one file) per week is bounded.
        self._write(rows.unionByName(marks).repartition("week_start_date"), "keywords")

    # -- SQL views --------------------------------------------------------------
    def register_views(self, spark: SparkSession) -> list[str]:
        """Register ``paper``, ``author``, ``journal`` and ``keyword`` session views."""
        views = {"paper": self.papers(spark), "author": self.authors(spark),
                 "journal": self.journals(spark), "keyword": self.keywords(spark)}
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        return list(views)


def _nulls_last(a, b):
    return (F.when(a.isNull() & b.isNull(), 0).when(a.isNull(), 1).when(b.isNull(), -1)
            .when(a < b, -1).when(a > b, 1).otherwise(0))


def _issn_then_name(left, right):
    by_issn = _nulls_last(left["issn"], right["issn"])
    return F.when(by_issn != 0, by_issn).otherwise(_nulls_last(left["name"], right["name"]))


def nest_children(papers: DataFrame, authors: DataFrame, journals: DataFrame,
                  key=("api_name", "api_id"), how: str = "left") -> DataFrame:
    """Papers with their author names and (issn, name) journals as sorted lists.

    A group is one paper's children. Both child tables are unioned and grouped once,
    then joined to the papers once. Lists are sorted by code point with nulls last; a
    paper without children gets empty lists. Child rows without a paper are dropped, or
    with ``how`` = ``full`` kept in rows where ``is_paper`` is false.
    """
    key = list(key)
    kids = authors.select(*key, F.lit(True).alias("_is_author"), F.col("name").alias("_author"),
                          F.lit(None).cast("string").alias("issn"),
                          F.lit(None).cast("string").alias("name")) \
        .unionByName(journals.select(*key, F.lit(False).alias("_is_author"),
                                     F.lit(None).cast("string").alias("_author"), "issn", "name"))
    grouped = kids.groupBy(*key).agg(
        F.collect_list(F.when(F.col("_is_author"), F.struct(F.col("_author").alias("n"))))
        .alias("_a"),
        F.collect_list(F.when(~F.col("_is_author"), F.struct("issn", "name"))).alias("_j"))
    empty_a = F.array().cast("array<string>")
    empty_j = F.array().cast(f"array<{schemas.STORED_JOURNAL.simpleString()}>")
    # Of papers that share a key, one takes the children.
    nth = F.row_number().over(Window.partitionBy(*key).orderBy("title", "published_date"))
    nested = papers.withColumn("is_paper", F.lit(True)).withColumn("_nth", nth).join(
        grouped.withColumn("_nth", F.lit(1)), [*key, "_nth"], how)
    return nested.select(
        *PAPER_COLUMNS, F.coalesce("is_paper", F.lit(False)).alias("is_paper"),
        F.coalesce(F.array_sort(F.transform("_a", lambda s: s["n"])), empty_a).alias("authors"),
        F.coalesce(F.array_sort("_j", _issn_then_name), empty_j).alias("journals"),
        F.lit(EARLIER).cast("long").alias("landing_id"))


def create_tables(spark: SparkSession, root: str) -> PaperStore:
    """Create the store's tables under ``root`` if absent and register the four views."""
    store = PaperStore(root).create(spark)
    store.register_views(spark)
    return store


def reset_tables(spark: SparkSession, root: str) -> PaperStore:
    """Empty the store's tables under ``root`` and register the four views anew."""
    store = PaperStore(root)
    store.reset(spark)
    store.register_views(spark)
    return store
