"""Exceptions raised when the input or storage state prevents an operation. Existing data is left intact."""


class LakeError(Exception):
    """Base class for all errors that the library raises intentionally."""


class NoInput(LakeError):
    """No input was found at the expected location."""


class HeaderMismatch(LakeError):
    """A header cannot be parsed, or files in the same input differ in their columns or column order."""


class OutputExists(LakeError):
    """An output directory already exists, or two inputs map to the same one."""


class DuplicateKeys(LakeError):
    """The merge source contains duplicate keys and there is no rule to resolve them."""


class TableMismatch(LakeError):
    """The table exists already, but with another location, other columns or other partitions."""
