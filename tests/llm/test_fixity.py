"""WARC files and their audit. The pages are made up, and all damage is done on purpose."""

import gzip
import hashlib
import random
import re
import shutil
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from monthwise.llm import warc
from monthwise.llm.fixity import ReplicaMerkleTrees
from tests.llm.prose import generate_text
from tests.support import rows

PAGES_SCHEMA = "url string, html string"
CAPTURE_TIME = datetime(2024, 5, 6, tzinfo=UTC)
SMALL_TREE_OPTIONS = {"range_bytes": 2_000, "fanout": 4, "block_bytes": 3_001}


@pytest.fixture(scope="module", params=[None, 6], ids=["plain", "gzip"])
def archive(request, frame, tmp_path_factory):
    folder = tmp_path_factory.mktemp("archive")
    pages = frame(
        PAGES_SCHEMA,
        *(
            (f"http://example.org/{n}", generate_text(n, 3_000 if n == 20 else 80))
            for n in range(50)
        ),
    )
    (name,) = (
        warc.write_warc(
            pages.coalesce(1), str(folder), CAPTURE_TIME, gzip_level=request.param
        )
        .select("file")
        .first()
    )
    return folder / name


def read_record_hashes(path):
    with pa.OSFile(str(path)) as file:
        return list(warc.hash_records(file, path.suffix == ".gz", 0, file.size()))


def build_replica_trees(session, folder, name, **replicas):
    for replica, data in replicas.items():
        (folder / replica / "a crawl").mkdir(parents=True)
        (folder / replica / "a crawl" / name).write_bytes(data)
    return ReplicaMerkleTrees(
        session,
        {replica: str(folder / replica) for replica in replicas},
        **SMALL_TREE_OPTIONS,
    )


def test_odd_pages_come_back_exactly(frame, tmp_path):
    pages = [
        ("http://a/é b\r\nX: y", "één"),
        (None, None),
        ("u", ""),
        ("u", ""),
        ("long", generate_text(1, 400_000)),
    ]
    table = frame(
        f"{PAGES_SCHEMA}, file int, records int", *((*page, 0, 0) for page in pages)
    ).coalesce(1)
    assert rows(warc.write_warc(table, str(tmp_path), CAPTURE_TIME)) == [
        ("part-000000.warc.gz", 5)
    ]
    found = []
    with gzip.open(tmp_path / "part-000000.warc.gz") as stream:
        while stream.readline() == b"WARC/1.1\r\n":
            headers = dict(
                line.decode().strip().split(": ")
                for line in iter(stream.readline, b"\r\n")
            )
            found.append(
                (
                    headers["WARC-Target-URI"],
                    stream.read(int(headers["Content-Length"])).decode(),
                )
            )
            assert stream.read(4) == b"\r\n\r\n"
    assert found == [
        ("http://a/%C3%A9%20b%0D%0AX:%20y", "één"),
        ("about:blank", ""),
        *pages[2:],
    ]
    with pytest.raises(FileExistsError):
        warc.write_warc(table, str(tmp_path), CAPTURE_TIME)


@pytest.mark.parametrize("block", [7, 1_000, 10**6])
def test_blocks_of_any_size_find_the_same_records(archive, block, monkeypatch):
    monkeypatch.setattr(warc, "_READ_BYTES", 333)
    data = archive.read_bytes()
    starts = [match.start() for match in re.finditer(re.escape(data[:10]), data)]
    expected = [
        (a, b - a, hashlib.sha256(data[a:b]).digest())
        for a, b in zip(starts, [*starts[1:], len(data)])
    ]
    file = pa.BufferReader(data)
    gzipped = archive.suffix == ".gz"
    found = [
        r
        for start in range(0, len(data), block)
        for r in warc.hash_records(file, gzipped, start, start + block)
    ]
    assert found == expected and len(found) == 50


def test_equal_replicas_have_equal_roots(strained, archive, tmp_path):
    trees = build_replica_trees(
        strained,
        tmp_path,
        archive.name,
        one=archive.read_bytes(),
        two=archive.read_bytes(),
    )
    (_, file, first), (_, _, second) = rows(trees.roots())
    assert (file, first) == (f"a crawl/{archive.name}", second)
    assert trees.differences().count() == 0


def test_flipped_bits_are_traced_to_their_records(
    strained, archive, tmp_path, either_join
):
    records = read_record_hashes(archive)
    data = archive.read_bytes()
    flipped = bytearray(data)
    for offset, length, _ in (records[n] for n in (0, 20, 49)):
        flipped[offset + length - 30] ^= 1
    found = build_replica_trees(
        strained, tmp_path, archive.name, a=data, b=bytes(flipped), c=data
    ).differences()
    verdicts = {"a": "intact", "b": "damaged", "c": "intact"}
    assert rows(found, "offset", "replica", "status") == [
        (records[n][0], *verdict) for n in (0, 20, 49) for verdict in verdicts.items()
    ]
    assert rows(found.filter("replica = 'a'"), "target_uri") == [
        (f"http://example.org/{n}",) for n in (0, 20, 49)
    ]


def test_the_descent_finds_what_comparing_all_records_finds(
    strained, archive, tmp_path
):
    data = bytearray(archive.read_bytes())
    draw = random.Random(3)
    data[read_record_hashes(archive)[7][0] + 1] ^= 0xFF
    for start in draw.sample(range(len(data)), 5):
        data[start : start + 40] = bytes(40)
    found = build_replica_trees(
        strained,
        tmp_path,
        archive.name,
        good=archive.read_bytes(),
        bad=bytes(data[:-2_500]),
    ).differences()
    good, bad = (
        set(read_record_hashes(path))
        for path in (archive, tmp_path / "bad/a crawl" / archive.name)
    )
    assert rows(found, "offset", "replica") == sorted(
        {(r[0], side) for r in good ^ bad for side in ("good", "bad")}
    )
    assert rows(found.select("replica", "status").distinct()) == [
        ("bad", "damaged"),
        ("bad", "missing"),
        ("good", "intact"),
    ]


def test_swapped_records_are_reported_as_moved(strained, archive, tmp_path):
    data = archive.read_bytes()
    first, second, third = (
        offset for offset, _, _ in read_record_hashes(archive)[19:22]
    )
    swapped = data[:first] + data[second:third] + data[first:second] + data[third:]
    found = build_replica_trees(
        strained, tmp_path, archive.name, one=data, two=swapped
    ).differences()
    assert rows(found.groupBy("status").count()) == [("missing", 2), ("moved", 4)]


def test_lost_and_empty_replicas(strained, frame, archive, tmp_path):
    assert (
        warc.write_warc(
            frame(PAGES_SCHEMA), str(tmp_path / "empty"), CAPTURE_TIME
        ).count()
        == 0
    )
    shutil.copytree(archive.parent, tmp_path / "full")
    empty = str(tmp_path / "empty")
    full = str(tmp_path / "full")
    assert (
        ReplicaMerkleTrees(strained, {"one": empty, "two": empty}).differences().count()
        == 0
    )
    found = ReplicaMerkleTrees(strained, {"empty": empty, "full": full}).differences()
    assert rows(found.groupBy("replica", "status").count()) == [
        ("empty", "missing", 50),
        ("full", "intact", 50),
    ]
