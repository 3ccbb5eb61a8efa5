"""Market-specific configuration for listing analysis."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Market:
    """Settings for a market's time zone and the delivery platform that resells other shops' goods.

    Attributes:
        time_zone: Time zone used to report dates and times.
        platform_feed: Seller name used in the platform's own listing feed.
        platform_spellings: Lower-case substrings that identify other seller names as part of the platform.
        platform_label: Display name of the platform in reports.
    """

    time_zone: str = "Africa/Cairo"
    platform_feed: str = "zajelo"
    platform_spellings: tuple[str, ...] = ("zajelo", "زاجيلو")
    platform_label: str = "Zajelo"


DEFAULT_MARKET = Market()
