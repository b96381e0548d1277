"""Scan text for committed credentials with named regular expressions.

Every pattern is applied with ``rlike`` on the JVM; a file yields one finding
per label whose pattern matches its path or its content, however often.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Credential kinds the scan reports, as (label, Java regular expression).
# The last two ignore case.
DEFAULT_PATTERNS: tuple[tuple[str, str], ...] = (
    ("subscription_resource_id", r"/subscriptions/[0-9a-fA-F-]{20,}"),
    ("access_token", r"\bdapi[a-zA-Z0-9]{20,}\b"),
    ("signed_url_signature", r"(?i)(?:\?|&)sig=[^\s'\"]+"),
    ("client_secret_assignment", r"(?i)AZURE_CLIENT_SECRET\s*=\s*[^<\s][^\s]*"),
)

# Paths that document or test the patterns themselves and are never reported.
DEFAULT_ALLOW_LIST: tuple[str, ...] = (
    ".env.example",
    "scripts/check_repository_safety.py",
    "docs/deployment.md",
    "SECURITY.md",
)


def scan_secret_patterns(
    files: DataFrame,
    patterns: Sequence[tuple[str, str]] = DEFAULT_PATTERNS,
    allow_list: Sequence[str] = DEFAULT_ALLOW_LIST,
    path_col: str = "file_path",
    text_col: str = "content",
) -> DataFrame:
    """One row of (file_path, label) per file and matching pattern.

    Files with NULL content (binary files) and allow-listed paths are skipped.
    """
    path, text = F.col(path_col), F.col(text_col)
    candidates = files.filter(text.isNotNull() & ~path.isin(*allow_list))
    hits = F.array_compact(
        F.array(
            *[
                F.when(path.rlike(regex) | text.rlike(regex), F.lit(label))
                for label, regex in patterns
            ]
        )
    )
    return candidates.select(path.alias("file_path"), F.explode(hits).alias("label"))
