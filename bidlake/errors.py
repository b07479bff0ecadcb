"""Exception types that callers can handle separately."""


class BidlakeError(Exception):
    """Base class for all bidlake exceptions."""


class FeedError(BidlakeError):
    """A feed page could not be fetched within the retry limit."""


class EmptyExtractError(BidlakeError):
    """The feed has no records for the requested year, so existing data was not overwritten."""


class TableNotFoundError(BidlakeError):
    """The table has not been published."""


class ConcurrentRunError(BidlakeError):
    """This run was aborted because a concurrent run was publishing under the same name."""


class UnreadableTableError(BidlakeError):
    """The table's files exist but cannot be read as the expected table."""


class MalformedFileError(BidlakeError):
    """An input file is malformed in a way that would drop records."""


class TooManyColumnsError(BidlakeError):
    """The number of distinct fields in the records exceeds the table's column limit."""


class LostLinesError(BidlakeError):
    """The written data does not match the source, so existing data was not overwritten."""


class ReferentialIntegrityError(BidlakeError):
    """A surrogate key does not match exactly one row in the referenced table."""


class NoTrainingDataError(BidlakeError):
    """There are no rows to train a model on."""
