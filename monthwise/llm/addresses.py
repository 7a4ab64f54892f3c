"""Column expressions that extract the host, registered domain and top-level domain from URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    rtrim,
    when,
)

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)
# Common second-level labels under country-code TLDs, as in co.uk or com.br.
_SECOND_LEVEL_LABELS = "ac co com edu go gob gouv gov mil ne net or org".split()
_DOMAIN_PATTERN = (
    rf"(?:^|\.)([^.]*\.(?:(?:{'|'.join(_SECOND_LEVEL_LABELS)})\.[a-z]{{2}}|[^.]*))$"
)
_IP_ADDRESS_PATTERN = r"^(?:[0-9.]+|\[.*)$"


def extract_host(url: Column) -> Column:
    """Return the lowercase host without user info, port or trailing dot. Accepts bare hostnames; null becomes empty."""
    return rtrim(
        regexp_extract(lower(coalesce(url, lit(""))), _HOST_PATTERN, 1), lit(".")
    )


def extract_domain(host: Column) -> Column:
    """Return a host's last two labels, or three for a public suffix such as ``co.uk``. IP addresses are unchanged."""
    domain = when(
        ~host.rlike(_IP_ADDRESS_PATTERN),
        nullif(regexp_extract(host, _DOMAIN_PATTERN, 1), lit("")),
    )
    return coalesce(domain, host)


def extract_tld(host: Column) -> Column:
    """Return a host's top-level domain, or an empty string for single-label hosts and IP addresses."""
    return when(host.rlike(_IP_ADDRESS_PATTERN), "").otherwise(
        regexp_extract(host, r"\.([^.]*)$", 1)
    )
