"""Audit replicas of a WARC collection against each other using Merkle trees.

Records are the leaves. Each internal node hashes, in order, the children that start within a fixed
offset range, up to one root per file. Replicas are compared at the roots, and only mismatched
branches are traversed down to the records.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_position,
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    element_at,
    explode,
    first,
    get,
    greatest,
    inline,
    lit,
    lower,
    map_from_entries,
    min_by,
    monotonically_increasing_id,
    nullif,
    octet_length,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from tallycast.errors import SourceError
from tallycast.llm.frames import stage
from tallycast.sources.files import Folder

# Size of the byte range covered by a node at each level below the root.
RANGE_BYTES = (1 << 16, 1 << 21, 1 << 26)

_WHOLE_FILE_RANGE_BYTES = 1 << 62
_WARC_MARKER = "WARC/1."
_BLANK_LINE = "\r\n\r\n"


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for every file in every replica.

    ``levels[0]`` holds the records and ``levels[-1]`` the roots. A node has ``replica``, ``file``,
    ``offset`` and ``hash``, and the nodes of ``levels[n + 1]`` each cover ``spans[n]`` bytes.
    """

    replicas: tuple[str, ...]
    spans: tuple[int, ...]
    levels: tuple[DataFrame, ...]


def read_warc_records(
    spark: SparkSession, folder: str, salvage: bool = False
) -> DataFrame:
    """List the records of all plain or gzipped WARC files under a folder.

    Returns ``file`` (relative to the folder), ``offset`` and ``length`` in uncompressed bytes,
    ``target_uri`` and ``digest``. Files are streamed, uncompressed ones in parallel splits. The
    rows cover a file without gaps even if it is corrupt: when a record's declared length does not
    lead to the next record, parsing resumes at the next version line. Empty files produce no rows.

    A file that cannot be fully read, such as a corrupt gzip stream, raises an error naming the
    file. With ``salvage``, its listing stops shortly before the corruption instead, and the audit
    reports the rest as missing from that replica. Data unreadable in every replica is then not
    reported at all.
    """
    file_window = Window.partitionBy("file").orderBy("split", "number")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    boundary = when(col("is_claim"), col("declared_end")).otherwise(col("end"))
    has_matching_end = bool_or(~col("is_claim")).over(
        Window.partitionBy("file", boundary)
    )
    is_record_start = col("start") >= zeroifnull(
        F.max("trusted_end").over(preceding_window)
    )

    # A payload may itself contain the marker. A declared length is trusted if a fragment ends
    # exactly at the declared end, and the fragments within it are merged into one record.
    fragments = (
        _read_fragments(spark, folder, salvage)
        .withColumn("end", F.sum("size").over(running_window) - len(_WARC_MARKER))
        .withColumn("start", greatest(col("end") - col("size"), lit(0)))
        .filter(col("end") > 0)
        .withColumn("declared_end", col("start") + col("declared_size"))
        .withColumn("is_claim", explode(array(lit(False), lit(True))))
        .withColumn("trusted_end", when(has_matching_end, col("declared_end")))
        .filter("is_claim")
        .withColumn("opens", is_record_start)
        .withColumn(
            "offset", F.max(when(col("opens"), col("start"))).over(running_window)
        )
    )
    return fragments.groupBy("file", "offset").agg(
        (F.max("end") - F.min("start")).alias("length"),
        min_by("target_uri", "start").alias("target_uri"),
        when(count("*") == 1, first("digest"))
        .otherwise(_hash_in_order("fragments", "start", "digest"))
        .alias("digest"),
    )


def _read_fragments(spark: SparkSession, folder: str, salvage: bool) -> DataFrame:
    """Split files on the WARC marker; fragment sizes and digests include the leading marker."""
    paths = Folder(spark, folder).glob("")
    if len(paths) != 1:
        raise SourceError(f"{folder} is not a folder")
    depth = sum(map(bool, paths[0].split("/")))
    header = substring_index("value", _BLANK_LINE, 1)

    def get_field(name: str) -> Column:
        return nullif(regexp_extract(header, rf"(?i)\n{name}:[ \t]*(\S*)", 1), lit(""))

    overhead = len(_WARC_MARKER) + octet_length(header) + 2 * len(_BLANK_LINE)
    reader = spark.read.option("ignoreCorruptFiles", salvage)
    return reader.text(folder, lineSep=_WARC_MARKER, recursiveFileLookup=True).select(
        regexp_replace("_metadata.file_path", f"^(?:[^/]+/+){{{depth}}}", "").alias(
            "file"
        ),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("number"),
        (octet_length("value") + len(_WARC_MARKER)).alias("size"),
        (get_field("Content-Length").try_cast("int").cast("long") + overhead).alias(
            "declared_size"
        ),
        get_field("WARC-Target-URI").alias("target_uri"),
        _sha256(concat(lit(_WARC_MARKER), "value")).alias("digest"),
    )


def build_merkle_forest(
    replicas: Mapping[str, DataFrame], range_bytes: Sequence[int] = RANGE_BYTES
) -> MerkleForest:
    """Build one Merkle tree per file from each named replica's ``read_warc_records`` output.

    Rows with a null file or offset are ignored, as are extra columns. Identical rows are
    deduplicated, and conflicting rows at the same offset are hashed together as one leaf.
    """
    if not replicas or any(parent % child for child, parent in pairwise(range_bytes)):
        raise ValueError("There must be a replica, and each range must divide the next")
    columns = ("file", "offset", "length", "target_uri", "digest")
    tagged = [
        df.select(lit(name).alias("replica"), *columns) for name, df in replicas.items()
    ]
    content = sort_array(collect_set(concat_ws(":", "length", F.hex("digest"))))
    leaves = (
        reduce(DataFrame.unionByName, tagged)
        .dropna(subset=["file", "offset"])
        .groupBy("replica", "file", "offset")
        .agg(
            F.max("length").alias("length"),
            F.max("target_uri").alias("target_uri"),
            lit(1).alias("records"),
            _sha256(concat_ws(" ", lit("leaf"), content)).alias("hash"),
        )
    )
    levels = [stage(leaves)]
    spans = (*range_bytes, _WHOLE_FILE_RANGE_BYTES)
    for span in spans:
        by_parent = levels[-1].groupBy(
            "replica", "file", _range_start(span).alias("parent")
        )
        parents = by_parent.agg(
            F.sum("records"), _hash_in_order("node", "offset", "hash")
        )
        levels.append(
            stage(parents.toDF("replica", "file", "offset", "records", "hash"))
        )
    return MerkleForest(tuple(replicas), spans, tuple(levels))


def compare_roots(forest: MerkleForest) -> DataFrame:
    """Compare root hashes across replicas.

    Returns each ``file`` with its hex ``roots`` by replica, its ``records`` count, and whether all
    replicas ``agree``.
    """
    roots = sort_array(
        collect_list(struct("replica", lower(F.hex("hash")).alias("root")))
    )
    aggs = (
        roots.alias("roots"),
        F.max("records").alias("records"),
        _all_replicas_agree(forest),
    )
    return forest.levels[-1].groupBy("file").agg(*aggs)


def find_suspect_leaves(forest: MerkleForest) -> DataFrame:
    """Return the leaves reached by descending from the roots through mismatched nodes only."""
    nodes = forest.levels[-1]
    for span, children in zip(forest.spans[::-1], forest.levels[-2::-1], strict=True):
        mismatched = _find_mismatched_nodes(nodes, forest).select(
            "file", col("offset").alias("parent")
        )
        keyed_children = children.withColumn("parent", _range_start(span))
        nodes = keyed_children.join(mismatched, ["file", "parent"], "semi")
    return nodes.drop("parent")


def find_corrupt_records(forest: MerkleForest) -> DataFrame:
    """Return the records where a replica differs from the others, or no rows if all agree.

    The expected version at each offset is the one held by the most replicas, with an absent record
    also counting as a version. Ties go to the replica listed first. Returns ``replica``, ``file``,
    ``offset``, ``length``, ``target_uri`` and a ``finding``:

    - ``altered``: the replica has different bytes at this offset;
    - ``missing``: the replica lacks the record;
    - ``moved``: the record is intact at another offset, e.g. after an insertion or deletion;
    - ``unexpected``: the replica has an extra record at this offset.
    """
    minority = stage(_find_minority_replicas(find_suspect_leaves(forest), forest))

    def add_flag(
        df: DataFrame, version_col: str, lookup_col: str, flag: str
    ) -> DataFrame:
        lookup = minority.select(
            "replica", "file", f"{lookup_col}.hash", lit(True).alias(flag)
        )
        keyed = df.withColumn("hash", col(version_col)["hash"])
        joined = keyed.join(lookup.distinct(), ["replica", "file", "hash"], "left")
        return joined.fillna({flag: False})

    flagged = add_flag(
        add_flag(minority, "expected", "found", "elsewhere"),
        "found",
        "expected",
        "belongs",
    )
    is_missing = col("expected").isNotNull() & ~col("elsewhere")
    is_unexpected = col("found").isNotNull() & ~col("belongs")
    findings = array(
        when(is_missing & is_unexpected, _finding_struct("altered", "expected")),
        when(is_missing & ~is_unexpected, _finding_struct("missing", "expected")),
        when(col("elsewhere"), _finding_struct("moved", "expected")),
        when(is_unexpected & ~is_missing, _finding_struct("unexpected", "found")),
    )
    return flagged.select("replica", "file", "offset", inline(array_compact(findings)))


def _finding_struct(name: str, version: str) -> Column:
    return struct(
        f"{version}.length", f"{version}.target_uri", lit(name).alias("finding")
    )


def _sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _range_start(span: int) -> Column:
    return col("offset") - pmod("offset", lit(span))


def _hash_in_order(domain_tag: str, position_col: str, digest_col: str) -> Column:
    """Hash a group's digests with their positions, using ``domain_tag`` for domain separation."""
    children = sort_array(collect_list(struct(position_col, digest_col)))
    parts = transform(
        children, lambda c: concat_ws(":", c[position_col], F.hex(c[digest_col]))
    )
    return _sha256(concat_ws(" ", lit(domain_tag), parts))


def _all_replicas_agree(forest: MerkleForest) -> Column:
    in_all_replicas = count("*") == len(forest.replicas)
    return (in_all_replicas & (F.min("hash") == F.max("hash"))).alias("agree")


def _find_mismatched_nodes(
    nodes: DataFrame, forest: MerkleForest, *aggs: Column
) -> DataFrame:
    return (
        nodes.groupBy("file", "offset")
        .agg(_all_replicas_agree(forest), *aggs)
        .filter(~col("agree"))
    )


def _find_minority_replicas(leaves: DataFrame, forest: MerkleForest) -> DataFrame:
    """Return the ``found`` and ``expected`` versions for each minority replica at each offset."""
    entries = collect_list(struct("replica", struct("hash", "length", "target_uri")))
    names = array(*map(lit, forest.replicas))
    versions = col("versions")
    votes = transform(
        versions,
        lambda version: size(F.filter(versions, lambda v: version.eqNullSafe(v))),
    )
    majority_position = array_position(votes, array_max(votes)).cast("int")
    return (
        _find_mismatched_nodes(leaves, forest, map_from_entries(entries).alias("held"))
        .withColumn(
            "versions", transform(names, lambda name: try_element_at("held", name))
        )
        .withColumn("expected", element_at(versions, majority_position))
        .select(
            "file", "offset", "expected", posexplode(versions).alias("number", "found")
        )
        .filter(~col("found").eqNullSafe(col("expected")))
        .withColumn("replica", get(names, col("number")))
    )
