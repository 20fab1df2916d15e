"""Settings that change results.  Every job takes them as frozen dataclasses."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from dataclasses import dataclass, field, fields, is_dataclass, replace

# Price breakpoints of the search bands; the trailing None is the open end.
# 24 bands: 100k to 1M by 100k; 1.25M, 1.5M, 1.75M, 2M; 2.5M, 3M, 3.5M, 4M;
# 5M, 6M, 7M, 8M; 10M, 15M; then open.
DEFAULT_PRICE_BREAKPOINTS: tuple[int | None, ...] = (
    100000, 200000, 300000, 400000, 500000, 600000, 700000,
    800000, 900000, 1000000, 1250000, 1500000, 1750000,
    2000000, 2500000, 3000000, 3500000, 4000000, 5000000,
    6000000, 7000000, 8000000, 10000000, 15000000, None,
)

# Listing types dropped by cleaning, matched literally against the lower-cased title.
DEFAULT_EXCLUDED_LISTING_TYPES: tuple[str, ...] = (
    "land for sale",
    "plot for sale",
    "land to rent",
)


@dataclass(frozen=True)
class CleanSettings:
    """Settings of the cleaning phase."""

    min_price: int = 100000
    excluded_listing_types: tuple[str, ...] = DEFAULT_EXCLUDED_LISTING_TYPES
    excluded_postcode_prefixes: tuple[str, ...] = ()
    xor_key: int = 0


@dataclass(frozen=True)
class SiteSettings:
    """Where listing pages and images live on the crawled site."""

    detail_page_url_prefix: str = "https://www.homefinder.test/for-sale/details/"
    image_cdn_domain: str = "img.propcdn.test"
    location_name: str = ""


@dataclass(frozen=True)
class CrawlSettings:
    """Discovery and fetch settings."""

    price_breakpoints: tuple[int | None, ...] = DEFAULT_PRICE_BREAKPOINTS
    page_size: int = 25
    result_cap: int = 1000
    sample_size: int = 50
    max_attempts: int = 3
    dead_source_streak: int = 3
    site: SiteSettings = field(default_factory=SiteSettings)

    def bands(self) -> list[tuple[int, int, int | None]]:
        """``(band_no, price_min, price_max)`` for adjacent breakpoints; band_no from 1."""
        points = self.price_breakpoints
        return [(i + 1, points[i], points[i + 1]) for i in range(len(points) - 1)]


def with_values(settings, values: dict):
    """``settings`` with some fields changed; fields that hold settings take a dict."""
    own = {f.name: getattr(settings, f.name) for f in fields(settings)}
    changed = {}
    for name, value in values.items():
        if is_dataclass(own[name]):
            value = with_values(own[name], value)
        changed[name] = tuple(value) if isinstance(own[name], tuple) else value
    return replace(settings, **changed)


def job_arguments(job: Callable, values: dict) -> dict:
    """Keyword arguments for a job from settings by name: its own parameters, and fields of
    the settings it takes.  A name that the job doesn't know is an error."""
    arguments, known = {}, set()
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        if is_dataclass(parameter.default):
            names = {f.name for f in fields(parameter.default)}
            own = {name: value for name, value in values.items() if name in names}
            if own:
                arguments[parameter.name] = with_values(parameter.default, own)
            known |= names
        else:
            if parameter.name in values:
                arguments[parameter.name] = values[parameter.name]
            known.add(parameter.name)
    if unknown := sorted(set(values) - known):
        raise ValueError(f"{job.__name__} has no setting {', '.join(unknown)}; it has: {', '.join(sorted(known)) or 'none'}")
    return arguments
