"""Column masking for records landed outside production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import quote

# Personal columns of CRM records and what happens to them outside production.
DEFAULT_POLICY = {
    "OwnerId": "hash",
    "CreatedById": "hash",
    "LastModifiedById": "hash",
    "Name": "redact",
}
PRODUCTION = "PROD"
REDACTED = "***"


def mask_value(c: Column, action: str, salt: str, dtype) -> Column:
    """Mask one column.  NULL stays NULL for every action; '' is a value."""
    if action == "hash":
        return F.sha2(F.concat(F.lit(salt), c.cast("string")), 256)
    if action == "redact":
        return F.when(c.isNotNull(), F.lit(REDACTED))
    if action == "null":
        return F.lit(None).cast(dtype)
    raise ValueError(f"unknown masking action {action!r}")


def mask_columns(df: DataFrame, env: str, salt: str, policy: dict | None = None) -> DataFrame:
    """Mask the policy's columns unless ``env`` is exactly ``PROD``.

    Columns named in the policy but absent from ``df`` are ignored; all other
    columns pass through unchanged and in order.
    """
    if env == PRODUCTION:
        return df
    policy = DEFAULT_POLICY if policy is None else policy
    out = []
    for f in df.schema.fields:
        c = F.col(quote(f.name))
        if f.name in policy:
            out.append(mask_value(c, policy[f.name], salt, f.dataType).alias(f.name))
        else:
            out.append(c)
    return df.select(out)
