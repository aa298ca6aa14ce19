"""Jobs that export stored events as log files or publish them as messages."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from scoremill.jobs.intake import Counters
from scoremill.operators.encoding import (
    validate_encodable,
    can_encode_as_attributes,
    from_attributes,
    to_lines,
    to_messages,
)
from scoremill.operators.parsing import is_accepted, filter_rejected
from scoremill.sources.topics import FolderTopic, Topic, open_topic
from scoremill.storage.tables import open_table


def export_lines(
    events: DataFrame, folder: str, dataset: str, quarantine_table: str = "unfit_events"
) -> Counters:
    """Append events to a folder as headerless log files that the batch jobs can read."""
    counters = _quarantine_unserializable_events(events, dataset, quarantine_table)
    to_lines(events).write.mode("append").text(folder)
    return counters


def publish_events(
    events: DataFrame,
    topic: str | Topic,
    dataset: str,
    quarantine_table: str = "unfit_events",
) -> Counters:
    """Publish events as score messages that the streaming jobs can read.

    The input is scanned once if the topic is a ``FolderTopic`` and all columns are strings or
    integers. Otherwise, finding unserializable events takes a separate pass. In both cases they
    are quarantined before anything is published.
    """
    topic = open_topic(topic)
    if isinstance(topic, FolderTopic) and can_encode_as_attributes(events):
        return _publish_in_one_pass(events, topic, dataset, quarantine_table)
    counters = _quarantine_unserializable_events(events, dataset, quarantine_table)
    topic.publish(to_messages(events))
    return counters


def _publish_in_one_pass(
    events: DataFrame, topic: FolderTopic, dataset: str, quarantine_table: str
) -> Counters:
    counters, observation = {}, Observation()

    def quarantine(unsent_messages: DataFrame) -> None:
        rejected_events = from_attributes(unsent_messages, events.schema)
        counters.update(
            _quarantine_unserializable_events(
                rejected_events, dataset, quarantine_table
            )
        )

    messages = to_messages(events, keep_unfit=True)
    topic.publish(
        messages.observe(observation, F.count("payload").alias("fit_events")),
        quarantine,
    )
    return counters | observation.get


def _quarantine_unserializable_events(
    events: DataFrame, dataset: str, table_name: str
) -> Counters:
    """Append unserializable events to a table with the reason; return valid and rejected counts."""
    observation = Observation()
    validated = validate_encodable(events).observe(
        observation,
        F.count_if(is_accepted()).alias("fit_events"),
        F.count_if(~is_accepted()).alias("unfit_events"),
    )
    open_table(events.sparkSession, dataset, table_name, validated.schema).write(
        filter_rejected(validated)
    )
    return {"fit_events": 0, "unfit_events": 0} | observation.get
