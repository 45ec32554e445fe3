"""Tests for Merkle tree audits of small WARC collections. Records and corruption are synthetic."""

import gzip
import hashlib
from itertools import accumulate

import pytest
from py4j.protocol import Py4JJavaError

from tallycast.errors import SourceError
from tallycast.llm import fixity
from tallycast.runtime import small_frame
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

RANGES = (1024, 8192)


def make_record(name: object, payload: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Target-URI: urn:{name}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


RECORDS = [make_record(n, corpus.prose(20, n).encode()) for n in range(200)]
OFFSETS = list(accumulate(map(len, RECORDS), initial=0))


def with_flipped_byte(record_index: int, place: int = -9) -> list[bytes]:
    corrupted = bytearray(RECORDS[record_index])
    corrupted[place] ^= 0x80
    return [*RECORDS[:record_index], bytes(corrupted), *RECORDS[record_index + 1 :]]


@pytest.fixture
def forest_of(spark, tmp_path):
    def build_forest(**replicas: dict[str, list[bytes]]) -> fixity.MerkleForest:
        for replica, files in replicas.items():
            (tmp_path / replica / "sub").mkdir(parents=True)
            for name, records in files.items():
                (tmp_path / replica / name).write_bytes(b"".join(records))
        listings = {
            name: fixity.read_warc_records(spark, str(tmp_path / name))
            for name in replicas
        }
        return fixity.build_merkle_forest(listings, RANGES)

    return build_forest


def collect_damage_findings(forest: fixity.MerkleForest) -> list[tuple]:
    return rows_of(fixity.find_corrupt_records(forest).drop("length"))


def test_reads_records_across_splits_from_gzip_and_with_edge_case_payloads(
    spark, tmp_path
):
    payloads = [
        b"",
        bytes(range(256)),
        make_record("inner", b"x"),
        b"WARC/1.WARC/1.",
        b"y" * 300_000,
    ]
    payloads.insert(1, make_record("overlong", b"x" * 99)[:-50])
    records = RECORDS + [
        make_record(200 + n, payload) for n, payload in enumerate(payloads)
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (tmp_path / "empty.warc").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "9001")
    actual = fixity.read_warc_records(session, str(tmp_path)).collect()
    records_with_offsets = list(
        zip(accumulate(map(len, records), initial=0), records, strict=False)
    )
    expected = [
        (file, offset, len(content), f"urn:{n}")
        for file in ("plain.warc", "packed.warc.gz")
        for n, (offset, content) in enumerate(records_with_offsets)
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    expected_digests = {
        (offset, hashlib.sha256(r).digest())
        for offset, r in records_with_offsets
        if r.count(b"WARC/1.") == 1
    }
    assert expected_digests <= {(row.offset, row.digest) for row in actual}


def test_majority_vote_identifies_corrupt_replica(forest_of):
    intact_files = {"a.warc": RECORDS, "sub/b.warc": RECORDS}
    forest = forest_of(
        first=intact_files | {"a.warc": with_flipped_byte(3)},
        second=intact_files,
        third=intact_files | {"a.warc": with_flipped_byte(150)},
    )
    roots_df = fixity.compare_roots(forest).select("file", "records", "agree")
    assert_same_rows(
        rows_of(roots_df), [("a.warc", 200, False), ("sub/b.warc", 200, True)]
    )
    expected = [("first", 3), ("third", 150)]
    assert_same_rows(
        collect_damage_findings(forest),
        [(r, "a.warc", OFFSETS[n], f"urn:{n}", "altered") for r, n in expected],
    )
    suspect_ranges = {
        (row.file, row.offset // 1024)
        for row in fixity.find_suspect_leaves(forest).collect()
    }
    assert suspect_ranges == {("a.warc", OFFSETS[n] // 1024) for _, n in expected}


def test_detects_deletions_insertions_swaps_and_corrupt_framing(forest_of):
    records = RECORDS[:4]
    extra_record = make_record("extra", b"not in the original")
    same_length_records = [make_record("x", b"1"), make_record("y", b"2")]
    original = dict.fromkeys(("cut", "gap", "grown", "framing"), records)
    original |= {"gone": records[:1], "swap": same_length_records}
    corrupted = {
        "cut": [*records[:2], records[2][:-20]],
        "gap": [*records[:2], records[3]],
        "grown": [*records, extra_record],
        "framing": with_flipped_byte(2, place=0)[:4],
        "swap": same_length_records[::-1],
    }
    expected = [
        ("cut", OFFSETS[2], "urn:2", "altered"),
        ("cut", OFFSETS[3], "urn:3", "missing"),
        ("gap", OFFSETS[2], "urn:2", "missing"),
        ("gap", OFFSETS[3], "urn:3", "moved"),
        ("gone", 0, "urn:0", "missing"),
        ("grown", OFFSETS[4], "urn:extra", "unexpected"),
        ("framing", OFFSETS[1], "urn:1", "altered"),
        ("framing", OFFSETS[2], "urn:2", "missing"),
        ("swap", 0, "urn:x", "moved"),
        ("swap", len(same_length_records[0]), "urn:y", "moved"),
    ]
    actual = collect_damage_findings(forest_of(original=original, copy=corrupted))
    assert_same_rows(actual, [("copy", *finding) for finding in expected])


@pytest.mark.parametrize("cut_off", [False, True])
def test_corrupt_gzip_fails_unless_salvage_is_enabled(spark, tmp_path, cut_off):
    members = [gzip.compress(content) for content in RECORDS]
    corrupted_members = [
        *members[:120],
        members[120][:40],
        *([] if cut_off else members[121:]),
    ]
    replicas = {"whole": members, "broken": corrupted_members}
    for name, replica_members in replicas.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.warc.gz").write_bytes(b"".join(replica_members))
        (tmp_path / name / "b.warc.gz").write_bytes(b"".join(members))
    with pytest.raises(Py4JJavaError, match="broken/a.warc.gz"):
        fixity.read_warc_records(spark, str(tmp_path / "broken")).collect()

    listings = {
        n: fixity.read_warc_records(spark, str(tmp_path / n), salvage=True)
        for n in replicas
    }
    actual = sorted(
        collect_damage_findings(fixity.build_merkle_forest(listings, RANGES))
    )
    missing_indices = range(len(RECORDS) - len(actual), len(RECORDS))
    assert missing_indices.start in (119, 120)
    assert actual == [
        ("broken", "a.warc.gz", OFFSETS[n], f"urn:{n}", "missing")
        for n in missing_indices
    ]


def test_handles_listings_with_nulls_duplicates_and_extra_columns(spark):
    schema = "file string, offset long, length long, target_uri string, digest binary"
    rows = [("a", 0, 9, "urn:0", b"1"), ("a", 9, None, None, None)]
    edge_case_df = small_frame(
        spark, [*rows, *rows, (None, 0, 1, None, b""), ("a", *[None] * 4)], schema
    )
    listings = {
        "tidy": small_frame(spark, rows, schema),
        "odd": corpus.with_conflicting_columns(edge_case_df, "replica", "hash"),
        "void": small_frame(spark, [], schema),
    }
    expected = [("void", "a", 0, "urn:0", "missing"), ("void", "a", 9, None, "missing")]
    assert_same_rows(
        collect_damage_findings(fixity.build_merkle_forest(listings)), expected
    )


def test_empty_replicas_match_and_missing_replica_raises(spark, forest_of, tmp_path):
    assert collect_damage_findings(forest_of(first={}, second={})) == []
    with pytest.raises(SourceError, match="nowhere"):
        fixity.read_warc_records(spark, str(tmp_path / "nowhere"))
