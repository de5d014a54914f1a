"""Device and browser families, matched by exact name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device names of each family (exact, case- and space-sensitive). The families
# overlap: an iPhone is both Apple and mobile, a Mac both Apple and desktop.
DEVICE_FAMILIES = {
    "apple_device": ("Mac Desktop", "iPhone", "iPad Tablet", "iPodtouch"),
    "desktop_device": ("Mac Desktop", "Windows Desktop", "Chromebook", "Linux Desktop"),
    "tablet_device": ("Android App Unknown Phone/Tablet", "iPad Tablet", "Tablet"),
    "mobile_device": ("Android Phone", "iPhone", "Windows Phone", "Blackberry", "Opera Phone"),
}

# Browsers merged into one 'Mobile' value before rare values are collapsed.
MOBILE_BROWSERS = ("Mobile Safari", "Chrome Mobile", "IE Mobile", "Mobile Firefox",
                   "Android Browser")


def family_flags(device: Column, families: dict[str, tuple[str, ...]] = DEVICE_FAMILIES
                 ) -> list[Column]:
    """One 0/1 int column per family; a null or unknown name gives 0 everywhere."""
    return [F.coalesce(device.isin(list(names)), F.lit(False)).cast("int").alias(name)
            for name, names in families.items()]


def merge_values(col: Column, values: tuple[str, ...] = MOBILE_BROWSERS,
                 to: str = "Mobile") -> Column:
    """Replace any of ``values`` (exact match) by ``to``; everything else is kept."""
    return F.when(col.isin(list(values)), F.lit(to)).otherwise(col)
