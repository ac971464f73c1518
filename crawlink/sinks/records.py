"""Record sinks: SequenceFile, JSON Lines and key-TAB-JSON text, each to a new folder.

Every writer fails when the folder exists; nothing is overwritten. JSON Lines and TSV are written
by the DataFrame text writer. Spark has no DataFrame SequenceFile writer, so the two SequenceFile
formats take one final step through the RDD API: the (key, value) pairs cross into the Hadoop
output format as text, once per record, on the executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlink.functions.records import NO_URL_KEY
from crawlink.session import fresh_child, move_folder

SEQUENCE = "sequence"
TEXT = "text"
TSV = "tsv"
SEQUENCE_COMPRESSED = "sequence_compressed"
FORMATS = (SEQUENCE, TEXT, TSV, SEQUENCE_COMPRESSED)

TEXT_CLASS = "org.apache.hadoop.io.Text"
SEQUENCE_OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"
# Record-level compression with the default (zlib) codec.
RECORD_COMPRESSION = {
    "mapreduce.output.fileoutputformat.compress": "true",
    "mapreduce.output.fileoutputformat.compress.codec": "org.apache.hadoop.io.compress.DefaultCodec",
    "mapreduce.output.fileoutputformat.compress.type": "RECORD",
}


def check_format(output_format: str) -> str:
    if output_format not in FORMATS:
        raise ValueError(f"unknown output format {output_format!r}; expected one of {', '.join(FORMATS)}")
    return output_format


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def _pairs(records: DataFrame):
    return records.select("key", "value").rdd.map(lambda r: (r[0], r[1]))


def write_sequence(records: DataFrame, path: str) -> None:
    """(key, value) pairs as a SequenceFile of Text keys and Text values."""
    if _exists(records.sparkSession, path):
        raise FileExistsError(path)
    _pairs(records).saveAsSequenceFile(path)


def write_sequence_compressed(records: DataFrame, path: str) -> None:
    """(key, value) pairs as a SequenceFile with record compression and the default codec."""
    if _exists(records.sparkSession, path):
        raise FileExistsError(path)
    _pairs(records).saveAsNewAPIHadoopFile(
        path, SEQUENCE_OUTPUT_FORMAT, keyClass=TEXT_CLASS, valueClass=TEXT_CLASS, conf=RECORD_COMPRESSION)


def write_text(records: DataFrame, path: str) -> None:
    """One JSON object per line, UTF-8."""
    records.select("value").write.mode("errorifexists").text(path)


def write_tsv(records: DataFrame, path: str) -> None:
    """``key TAB json`` per line, nothing quoted or escaped. A key that holds a tab or a line end would
    break its line, so it stops the job."""
    broken = F.raise_error(F.concat(F.lit("a key with a tab or line end cannot be written as a line: "), F.to_json(F.struct("key"))))
    line = F.when(F.col("key").rlike(r"[\t\r\n]"), broken.cast("string")).otherwise(F.concat_ws("\t", "key", "value"))
    records.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_records(records: DataFrame, path: str, output_format: str) -> None:
    writer = {SEQUENCE: write_sequence, TEXT: write_text, TSV: write_tsv,
              SEQUENCE_COMPRESSED: write_sequence_compressed}[check_format(output_format)]
    writer(records, path)


def write_branches(spark: SparkSession, branches: dict[str, DataFrame], output_format: str) -> None:
    """Write several sets of records, given by their folders. Each is written beside its folder under a
    name that readers skip, all are moved into place once all are complete."""
    staged = {}
    for path, records in branches.items():
        folder, name = path.rstrip("/").rsplit("/", 1)
        staged[path] = fresh_child(folder, f"_{name}")
        write_records(records, staged[path], output_format)
    for path in branches:
        if _exists(spark, path):
            raise FileExistsError(path)
    for path, written in staged.items():
        move_folder(spark, written, path)


def read_sequence(spark: SparkSession, path: str) -> DataFrame:
    """``key, value`` pairs of a Text/Text SequenceFile folder (compressed or not)."""
    rdd = spark.sparkContext.sequenceFile(path, TEXT_CLASS, TEXT_CLASS)
    return spark.createDataFrame(rdd, "key string, value string")


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """JSON Lines records; the key is recovered from the record's url field."""
    lines = spark.read.text(path)
    url = F.get_json_object("value", "$.url")
    return lines.select(F.coalesce(F.nullif(url, F.lit("")), F.lit(NO_URL_KEY)).alias("key"), "value")


def read_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Records of a key-TAB-JSON folder, split at the first tab."""
    lines = spark.read.text(path)
    return lines.select(
        F.substring_index("value", "\t", 1).alias("key"),
        F.expr("substr(value, instr(value, '\t') + 1)").alias("value"),
    )


def read_records(spark: SparkSession, path: str, output_format: str) -> DataFrame:
    fmt = check_format(output_format)
    if fmt in (SEQUENCE, SEQUENCE_COMPRESSED):
        return read_sequence(spark, path)
    if fmt == TEXT:
        return read_text(spark, path)
    return read_tsv(spark, path)


def sequence_file_header(path: str) -> dict:
    """Key class, value class and compression flags of a local SequenceFile part file."""
    with open(path, "rb") as fh:
        data = fh.read(4096)
    if data[:3] != b"SEQ":
        raise ValueError(f"{path} is not a SequenceFile")
    pos = 4

    def text():
        nonlocal pos
        n = data[pos]
        pos += 1
        value = data[pos:pos + n].decode("utf-8")
        pos += n
        return value

    key_class, value_class = text(), text()
    compressed, block = bool(data[pos]), bool(data[pos + 1])
    pos += 2
    codec = text() if compressed else None
    return {"version": data[3], "key_class": key_class, "value_class": value_class,
            "compressed": compressed, "block_compressed": block, "codec": codec}
