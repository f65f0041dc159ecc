"""Streaming jobs that process raw member export lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.models.churn import ChurnModel
from holdfast.operators.member_lines import (
    ACCEPTED_LINES_SCHEMA,
    REJECTED_LINES_SCHEMA,
    STATUSES,
    parse_accepted_lines,
    validate_lines,
    line_counts,
    get_rejected_lines,
)
from holdfast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from holdfast.streaming.job import StreamJob, merge_by_sum


class CsvIngestJob(StreamJob):
    """Routes lines to the ``accepted`` and ``quarantine`` tables and maintains per-file counts."""

    _MEMBER = build_schema(file_name=STRING, member_no=BIGINT)
    _TALLY = build_schema(
        file_name=STRING, **dict.fromkeys(("line_count", *STATUSES, "members"), BIGINT)
    )

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        super().__init__(spark, state_dir)
        self.accepted = self._table("accepted", ACCEPTED_LINES_SCHEMA)
        self.quarantine = self._table("quarantine", REJECTED_LINES_SCHEMA)
        # A file can span batches, so deduplicate its members against earlier batches.
        file_partition = F.hash("file_name")
        self._members = self._ledger(
            "file_members", self._MEMBER, self._MEMBER.names, file_partition
        )
        self._tally = self._table("file_tally", self._TALLY, merge_by_sum("file_name"))

    def changes(self, lines: DataFrame) -> DataFrame:
        return validate_lines(lines)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        accepted = parse_accepted_lines(batch)
        self.accepted.commit(accepted, batch_id)
        self.quarantine.commit(get_rejected_lines(batch), batch_id)
        new_member_counts = (
            self._members.admit(accepted, batch_id)
            .groupBy("file_name")
            .agg(F.count("*").alias("members"))
        )
        counts = line_counts(batch, "file_name").unionByName(
            new_member_counts, allowMissingColumns=True
        )
        self._tally.commit(counts.fillna(0), batch_id)

    def result(self) -> DataFrame:
        return self._tally.read()


class RecordScoring(StreamJob):
    """Scores valid lines with a fixed model and routes invalid ones to ``quarantine``.

    The state directory is tied to its original model; resuming with a retrained model fails.
    """

    _SCORED = build_schema(
        line_id=BIGINT,
        member_no=BIGINT,
        r=INT,
        f=INT,
        m=INT,
        churn_probability=DOUBLE,
        churn_predicted=INT,
    )

    def __init__(self, spark: SparkSession, state_dir: str, model_dir: str) -> None:
        self._model = ChurnModel.load(spark, model_dir)
        super().__init__(spark, state_dir, model=self._model.classifier.uid)
        self._scored = self._table("scored_lines", self._SCORED)
        self.quarantine = self._table("quarantine", REJECTED_LINES_SCHEMA)

    def changes(self, lines: DataFrame) -> DataFrame:
        return validate_lines(lines)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self._scored.commit(
            self._model.score_records(parse_accepted_lines(batch)), batch_id
        )
        self.quarantine.commit(get_rejected_lines(batch), batch_id)

    def result(self) -> DataFrame:
        return self._scored.read()
