"""URL and OS-version cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crashflow.functions.common import col_

# scheme://authority followed by the rest; anything else is not a usable URL.
URL_PATTERN = r"^([a-z]+)://([^/?#]+)(.*)$"
URL_MAX_LEN = 255


def url_authority(url) -> Column:
    return F.regexp_extract(col_(url), URL_PATTERN, 2)


def url_domain(url) -> Column:
    """The host of a URL, without any `user:pass@`; NULL when the URL does not parse."""
    c = col_(url)
    return F.when(c.rlike(URL_PATTERN), F.regexp_replace(url_authority(c), r"^.*@", ""))


def clean_url(url) -> Column:
    """scheme://authority + path, the path cut at the first of `?&=;` and stripped of trailing `/`.

    NULL when the URL does not parse; capped at 255 characters.
    """
    c = col_(url)
    path = F.regexp_extract(F.regexp_extract(c, URL_PATTERN, 3), r"^([^?&=;]*)", 1)
    joined = F.concat(F.regexp_extract(c, URL_PATTERN, 1), F.lit("://"), url_authority(c), path)
    cleaned = F.regexp_replace(joined, r"/+$", "")
    return F.when(c.rlike(URL_PATTERN), F.substring(cleaned, 1, URL_MAX_LEN))


def url_is_private(url, domain) -> Column:
    """URLs that must not be shown: file URLs, non-HTTP schemes, credentials before the host, dotless hosts."""
    u, d = col_(url), col_(domain)
    return (
        u.startswith("file:")
        | ~u.rlike(r"^https?://")
        | url_authority(u).contains("@")
        | ~F.coalesce(d, F.lit("")).contains(".")
    )


def domain_suffixes(domain) -> Column:
    """Every whole-label suffix of a host, longest first: a.b.com gives [a.b.com, b.com, com]."""
    labels = F.split(col_(domain), r"\.", -1)
    n = F.size(labels)
    return F.transform(
        F.sequence(F.lit(0), F.greatest(n - 1, F.lit(0))),
        lambda i: F.array_join(F.slice(labels, i + 1, n), "."),
    )


# Architectures looked for anywhere behind the version of a Linux kernel string.
LINUX_ARCH = "(i586|i686|sun4u|i86pc|x86_64)"
LINUX_VERSION = r"^0\.0\.0 [lL]inux ([0-9.]+[0-9])"


def clean_os_version(os_name, os_version) -> Column:
    """Linux kernel strings shrink to `version arch`, `version ?arch?` or ''; other OS keep their version."""
    name, ver = col_(os_name), col_(os_version)
    version = F.regexp_extract(ver, LINUX_VERSION, 1)
    arch = F.regexp_extract(ver, "(?s)" + LINUX_VERSION + ".*" + LINUX_ARCH, 2)  # the last one counts
    linux = (
        F.when(version == "", F.lit(""))
        .when(arch != "", F.concat(version, F.lit(" "), arch))
        .otherwise(F.concat(version, F.lit(" ?arch?")))
    )
    return F.when((name == "Linux") & ver.isNotNull(), linux).otherwise(ver)
