"""Publishing many tables as CSV folders of given names, each replaced in one step."""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Renames mostly wait for the file system, so several run side by side.
RENAMING_THREADS = 8


def publish_csv(lines: DataFrame, names: DataFrame, root: str) -> None:
    """Write the CSV text `lines` (file_id, part, line_no, line) of each row of `names` (file_id, name) to `<root>/<name>`.

    All tables are written aside by one job; then each finished folder takes
    its name by a rename, so readers see a whole table at any time and a failed
    run leaves the old ones. What a table replaces is moved to
    `<root>/_replaced/<run>`. Each part of a table is a file with a header.
    """
    spark = lines.sparkSession
    root, run = root.rstrip("/"), uuid.uuid4().hex
    staged, replaced = f"{root}/_staged/{run}", f"{root}/_replaced/{run}"
    out = lines.join(names.select("file_id"), "file_id").repartition("file_id", "part").sortWithinPartitions("file_id", "part", "line_no")
    out.select("file_id", "part", "line").write.partitionBy("file_id", "part").text(staged)

    # Spark lists the staged files, so that a table costs the loop below a few renames only.
    written = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(staged).where("length > 0").select(
        *(F.regexp_extract("path", r"/file_id=(-?\d+)/part=(\d+)/[^/]*$", k).cast("bigint").alias(c) for k, c in ((1, "file_id"), (2, "part"))), "path"
    )
    tables = written.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct("part", "path"))).alias("files"))
    folder = F.replace(F.replace("name", F.lit("/"), F.lit("%2F")), F.lit(":"), F.lit("%3A"))
    named = names.distinct().join(tables, "file_id").groupBy(folder.alias("folder")).agg(F.array_sort(F.collect_list(F.struct("file_id", "files"))).alias("tables"))

    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def rename(source: str, target: str) -> None:
        if not files.rename(path(source), path(target)):
            raise OSError(f"could not publish {target}")

    def publish(row: Row) -> None:
        target = f"{root}/{row.folder}"
        for k, table in enumerate(row.tables):
            finished = table.files[0].path.rpartition("/")[0]
            for i, file in enumerate(table.files):
                rename(file.path, f"{finished}/part-{file.part:05d}-{i}.csv")
            if files.exists(path(target)):
                files.mkdirs(path(f"{replaced}/{k}" if k else replaced))
                rename(target, f"{replaced}/{k}/{row.folder}" if k else f"{replaced}/{row.folder}")
            rename(finished, target)

    rows = named.toLocalIterator()
    with ThreadPoolExecutor(RENAMING_THREADS) as pool:
        while some := list(islice(rows, 1000)):
            list(pool.map(publish, some))
    files.delete(path(staged), True)
