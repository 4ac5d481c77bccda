"""Defaults of the agricultural feed: scope, start year, size limit and excluded commodities."""

from __future__ import annotations

from dataclasses import dataclass, field

# Commodity keys left out of the published table, as the original job listed them
# (58 entries, 56 distinct: COLDSTORAGECAPACITY and PRICEINDEXRATIO are listed twice).
DEFAULT_EXCLUDED_KEYS: tuple[str, ...] = (
    "CONSUMERPRICEINDEX", "COLDSTORAGECAPACITY", "NON-CITRUSOTHER",
    "CITRUSOTHER", "VEGETABLESOTHER", "PROPAGATIVEMATERIAL", "DAIRYPRODUCTSOTHER", "FIELDCROPSOTHER",
    "ANIMALSOTHER", "MACHINERYOTHER", "PRODUCTIONITEMSCONSUMERPRICEINDEX", "BUILDINGMATERIALS",
    "EXPENSESOTHER", "PRICEINDEXRATIO", "GRASSESLEGUMESOTHER", "FOODCROPOTHER", "FRUITOTHER",
    "POULTRYOTHER", "PPITW", "CASHRECEIPTTOTALS", "GOVTPROGRAMTOTALS", "VEGETABLETOTALS", "COLDSTORAGECAPACITY",
    "BEDDINGPLANTTOTALS", "FIELDCROPTOTALS", "CITRUSTOTALS", "POULTRYTOTALS", "FOODCROPTOTALS",
    "HORTICULTURETOTALS", "MACHINERYTOTALS", "NURSERYTOTALS", "GRAINSTORAGECAPACITY", "EXPENSETOTALS",
    "FRUITTOTALS", "BERRYTOTALS", "TREENUTTOTALS", "GRASSESLEGUMESTOTALS", "FLORICULTURETOTALS", "CHEMICALTOTALS",
    "DAIRYPRODUCTTOTALS", "AQUACULTURETOTALS", "CROPTOTALS", "FERTILIZERTOTALS", "LIVESTOCKTOTALS",
    "COMMODITYTOTALS", "SPECIALTYANIMALTOTALS", "SHEEPGOATSTOTALS", "NON-CITRUSTOTALS", "FEEDPRICERATIO", "FARMOPERATIONS", "PRICEINDEXRATIO",
    "PRODUCERSPRIMARY", "TRUCKSAUTOS", "POULTRYBY-PRODUCTMEALS", "PRACTICES", "FOODCOMMODITIES", "PRODUCTIONITEMS",
    "PLUM-APRICOTHYBRIDS",
)

# Characters removed from a commodity name to form its key.
KEY_STRIP_CHARS = " ,&()"


@dataclass(frozen=True)
class FeedProfile:
    """What one load takes from the service.

    state: the `state_alpha` every slice is restricted to ('US' is the national level).
    start_year: first year loaded; there is no upper bound.
    max_rows: a slice with this many records or more is rejected whole.
    """

    state: str = "US"
    start_year: int = 2015
    max_rows: int = 50_000
    excluded_keys: tuple[str, ...] = field(default=DEFAULT_EXCLUDED_KEYS)


DEFAULT_PROFILE = FeedProfile()
