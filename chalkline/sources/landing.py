"""Readers for inputs that may be plain files instead of tables: landed CSV files and the crawler's city list.

Under the data folder, ``landing/<feed>/`` takes precedence over the ``stage_files`` table, and
``crawl_cities.txt`` over the ``crawl_cities`` table. Feed folders are read recursively, regardless of
file extension or size. Only names that start with ``_`` or ``.`` are skipped, as writers use those for
markers and in-progress files.

Landed files have the ``stage_files`` columns, plus the ``size_bytes``, MD5 ``checksum`` and SHA-256
``digest`` of the whole file. A large file is split into several rows, each a standalone CSV chunk.
Exactly one row per file has ``is_last`` set, and only that row is guaranteed to have both hashes.
"""

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    substring_index,
    url_decode,
)

from chalkline.operators.lineage import union_all
from chalkline.sources.folders import Folder
from chalkline.sources.large_files import read_in_parts
from chalkline.sources.tables import (
    create_file_stream_reader,
    read_stream,
    read_table,
    repartition_if_needed,
)

LANDING_FOLDER = "landing"
CITY_LIST = "crawl_cities.txt"

FILE_METADATA_COLUMNS = ["path", "feed", "modified_at", "size_bytes"]
PART_BYTES = 32 * 2**20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Landing:
    """Files in the landing zone. ``listing`` has one row per file, with the ``FILE_METADATA_COLUMNS``.

    ``read`` takes a predicate on those columns and returns the matching files without opening the others.
    """

    listing: DataFrame
    read: Callable[[Column], DataFrame]

    @classmethod
    def below(cls, spark: SparkSession, root: str) -> "Landing":
        """Create a ``Landing`` from the feed folders under ``root``."""
        scan = _scan_files(spark.read, root)
        non_empty = _with_path_and_feed(scan, root)
        empty = _list_empty_files(scan, root)
        extra_dfs = [] if empty is None else [empty]
        return cls(
            union_all(
                df.select(FILE_METADATA_COLUMNS) for df in [non_empty, *extra_dfs]
            ),
            lambda cond: union_all(
                [
                    _with_content(non_empty.filter(cond)),
                    *(df.filter(cond) for df in extra_dfs),
                ]
            ),
        )

    @classmethod
    def of(
        cls, spark: SparkSession, data_dir: str, *, to_parse: bool = True
    ) -> "Landing":
        """Create a ``Landing`` for a data folder. With ``to_parse``, repartition ``stage_files`` if needed."""
        if Folder(spark, data_dir).has(LANDING_FOLDER):
            return cls.below(spark, f"{data_dir}/{LANDING_FOLDER}")
        table = read_table(spark, data_dir, "stage_files")
        files = to_landed_files(
            repartition_if_needed(table, data_dir, "stage_files") if to_parse else table
        )
        return cls(to_landed_files(table).select(FILE_METADATA_COLUMNS), files.where)


def read_landing_folder(spark: SparkSession, root: str) -> DataFrame:
    """Read all files in the feed folders under ``root``."""
    return Landing.below(spark, root).read(lit(True))


def read_landed_files(
    spark: SparkSession, data_dir: str, *, to_parse: bool = True
) -> DataFrame:
    """Read all landed files in a data folder."""
    return Landing.of(spark, data_dir, to_parse=to_parse).read(lit(True))


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``read_landed_files``, but as a stream and without the hashes. See also ``find_empty_landed_files``."""
    if Folder(spark, data_dir).has(LANDING_FOLDER):
        root = f"{data_dir}/{LANDING_FOLDER}"
        files = _with_content(
            _with_path_and_feed(
                _scan_files(create_file_stream_reader(spark), root), root
            )
        )
    else:
        files = to_landed_files(
            repartition_if_needed(
                read_stream(spark, data_dir, "stage_files"), data_dir, "stage_files"
            )
        )
    return files.drop("checksum", "digest")


def find_empty_landed_files(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """Return the landing folder's zero-byte files, if any. They trigger a micro-batch but produce no rows in it."""
    if not Folder(spark, data_dir).has(LANDING_FOLDER):
        return None
    root = f"{data_dir}/{LANDING_FOLDER}"
    return _list_empty_files(_scan_files(spark.read, root), root)


def to_landed_files(files: DataFrame) -> DataFrame:
    """Convert ``stage_files`` rows to the landed file schema. Already converted input is returned unchanged."""
    if "is_last" in files.columns:
        return files
    return _as_single_part(
        files.withColumn("size_bytes", octet_length("content").cast("long"))
    )


def read_city_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the city list into a single ``line`` column."""
    if Folder(spark, data_dir).has(CITY_LIST):
        return spark.read.text(f"{data_dir}/{CITY_LIST}").toDF("line")
    return read_table(spark, data_dir, "crawl_cities")


def _scan_files(reader, root: str) -> DataFrame:
    """Scan files recursively. Paths and sizes come from ``_metadata``, so filters prune files before opening them."""
    files = reader.load(
        root, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
    )
    metadata = {
        "uri": "file_path",
        "modified_at": "file_modification_time",
        "size_bytes": "file_size",
    }
    return files.selectExpr(
        *[f"_metadata.{field} AS {name}" for name, field in metadata.items()],
        "string(content)",
    )


def _with_content(files: DataFrame) -> DataFrame:
    """Load file content. Each large file is split by one task, then repartitioned for parallel parsing and writing."""
    is_small = col("size_bytes") <= PART_BYTES
    chunks = read_in_parts(files.filter(~is_small).drop("content"), PART_BYTES)
    # Without an explicit partition count, AQE would coalesce highly compressible chunks again.
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = chunks.repartition(num_partitions, "path", "part_no").drop("part_no")
    chunks = chunks.withColumn("content", col("content").cast("string"))
    return _as_single_part(files.filter(is_small)).unionByName(chunks).drop("uri")


def _list_empty_files(scan: DataFrame, root: str) -> DataFrame | None:
    """Return any zero-byte files, which Spark lists but skips during the scan."""
    spark, uris = scan.sparkSession, scan.inputFiles()
    if len(uris) == scan.count():
        return None
    listing = spark.createDataFrame(pa.table({"uri": uris}))
    skipped = (
        _with_path_and_feed(listing, root)
        .join(_with_path_and_feed(scan, root), "path", "anti")
        .toArrow()
    )
    millis = [
        Folder(spark, unquote(uri)).modified_millis()
        for uri in skipped["uri"].to_pylist()
    ]
    files = spark.createDataFrame(
        skipped.append_column("millis", pa.array(millis, pa.int64()))
    )
    columns = [
        "path",
        "feed",
        "timestamp_millis(millis) AS modified_at",
        "0L AS size_bytes",
        "'' AS content",
    ]
    return _as_single_part(files.selectExpr(*columns))


def _as_single_part(files: DataFrame) -> DataFrame:
    return files.selectExpr(
        "*",
        "true AS is_last",
        "md5(content) AS checksum",
        "sha2(content, 256) AS digest",
    )


def _with_path_and_feed(files: DataFrame, root: str) -> DataFrame:
    """Add the decoded relative ``path`` and the ``feed``. Files directly in ``root`` have no feed and are dropped."""
    path = substring(
        _uri_to_path("uri"), len(Folder(files.sparkSession, root).path) + 2, 2**30
    )
    with_feed = files.select(
        path.alias("path"), substring_index(path, "/", 1).alias("feed"), "*"
    )
    return with_feed.filter("path != feed")


def _uri_to_path(uri: str) -> Column:
    """Return the decoded path of a percent-encoded URI, without scheme and host."""
    return url_decode(
        replace(regexp_replace(uri, "^[^/]*(//[^/]*)?", ""), lit("+"), lit("%2B"))
    )
