"""Collections and credit-risk analytics for a loan book, on Spark."""

from loanbook.book import Book, Extracts, Selection, SlicedBook, StoredBook
from loanbook.quality.audit import AuditedBook
from loanbook.quality.cleaning import CleanedBook
from loanbook.session import build_session
from loanbook.sources.raw_files import read_extracts
from loanbook.sources.tables import read_book, write_book

__all__ = [
    "AuditedBook",
    "Book",
    "CleanedBook",
    "Extracts",
    "Selection",
    "SlicedBook",
    "StoredBook",
    "build_session",
    "read_book",
    "read_extracts",
    "write_book",
]
