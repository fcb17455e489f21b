"""Job exceptions, each with a stable error code that schedulers and alerts can match on."""


class OrderLakeError(Exception):
    """Base class for library errors. The message always starts with the error code."""

    code = "ORDERLAKE_ERROR"

    def __init__(self, detail: str):
        super().__init__(f"{self.code}: {detail}")
        self.detail = detail


class RawDataEmpty(OrderLakeError):
    """A load found no new records, which usually means that uploads have stopped."""

    code = "RAW_DATA_EMPTY"


class ProcessedDataEmpty(OrderLakeError):
    """The curated folder contains no files, so there is nothing to validate or serve."""

    code = "PROCESSED_DATA_EMPTY"


class QualityGateFailed(OrderLakeError):
    """At least one critical check failed."""

    code = "CRITICAL_CHECKS_FAILED"


class InvalidRules(OrderLakeError):
    """The configured checks do not form a valid quality gate."""

    code = "INVALID_RULES"


class CatalogConflict(OrderLakeError):
    """The table name conflicts with an existing table that this library must not redefine."""

    code = "CATALOG_CONFLICT"


class TableNotLocated(OrderLakeError):
    """A query requires a table that has no configured location."""

    code = "TABLE_NOT_LOCATED"


class UnknownQuery(OrderLakeError):
    """No query is registered under the given name."""

    code = "UNKNOWN_QUERY"


class LoadFailed(OrderLakeError):
    """A step of a multi-step load failed. Records the step, the error and its cause."""

    code = "LOAD_FAILED"

    def __init__(self, step: str, exc: Exception):
        is_library_error = isinstance(exc, OrderLakeError)
        self.step = step
        self.error = exc.code if is_library_error else type(exc).__name__
        self.cause = exc.detail if is_library_error else str(exc)
        super().__init__(f"step '{step}' ended with {self.error}: {self.cause}")
