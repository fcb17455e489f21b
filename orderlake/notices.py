"""Send warning and failure notifications through a pluggable notifier."""

import json
import logging
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from orderlake.functions.dates import utc_stamp
from orderlake.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

Notifier = Callable[[str, str], None]


def log_notice(subject: str, message: str) -> None:
    """Write a notification to the application log. This is the default notifier."""
    log.warning("%s\n%s", subject, message)


def create_outbox_notifier(spark: SparkSession, outbox_dir: str) -> Notifier:
    """Create a notifier that logs each message and writes a JSON file for a mailer or pager."""

    def write_notice(subject: str, message: str) -> None:
        log_notice(subject, message)
        path = f"{outbox_dir}/notice_{utc_stamp()}_{uuid.uuid4().hex}.json"
        payload = json.dumps({"subject": subject, "message": message})
        FileSystem(spark, outbox_dir).create_text(path, payload + "\n")

    return write_notice


def send(notifier: Notifier, subject: str, message: str) -> None:
    """Send a notification. Delivery errors are logged and never affect the job's outcome."""
    try:
        notifier(subject, message)
    except Exception:
        log.exception("Could not deliver the notice %r:\n%s", subject, message)
