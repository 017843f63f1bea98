"""Schemas of the listing and sold feeds, and the mapping between field and column names."""

from __future__ import annotations

import re
from dataclasses import dataclass

# Fields common to both feeds, in monthly file order.
SHARED_FIELDS = (
    "OriginalListPrice",
    "ListingKey",
    "CloseDate",
    "ClosePrice",
    "ListAgentFirstName",
    "ListAgentLastName",
    "Latitude",
    "Longitude",
    "UnparsedAddress",
    "PropertyType",
    "LivingArea",
    "ListPrice",
    "DaysOnMarket",
    "ListOfficeName",
    "BuyerOfficeName",
    "CoListOfficeName",
    "ListAgentFullName",
    "CoListAgentFirstName",
    "CoListAgentLastName",
    "BuyerAgentMlsId",
    "BuyerAgentFirstName",
    "BuyerAgentLastName",
    "FireplacesTotal",
    "AssociationFeeFrequency",
    "AboveGradeFinishedArea",
    "ListingKeyNumeric",
    "MLSAreaMajor",
    "TaxAnnualAmount",
    "CountyOrParish",
    "MlsStatus",
    "ElementarySchool",
    "AttachedGarageYN",
    "ParkingTotal",
    "BuilderName",
    "PropertySubType",
    "LotSizeAcres",
    "SubdivisionName",
    "BuyerOfficeAOR",
    "YearBuilt",
    "StreetNumberNumeric",
    "ListingId",
    "BathroomsTotalInteger",
    "City",
    "TaxYear",
    "BuildingAreaTotal",
    "BedroomsTotal",
    "ContractStatusChangeDate",
    "ElementarySchoolDistrict",
    "CoBuyerAgentFirstName",
    "PurchaseContractDate",
    "ListingContractDate",
    "BelowGradeFinishedArea",
    "BusinessType",
    "StateOrProvince",
    "CoveredSpaces",
    "MiddleOrJuniorSchool",
    "FireplaceYN",
    "Stories",
    "HighSchool",
    "Levels",
    "LotSizeDimensions",
    "LotSizeArea",
    "MainLevelBedrooms",
    "NewConstructionYN",
    "GarageSpaces",
    "HighSchoolDistrict",
    "PostalCode",
    "AssociationFee",
    "LotSizeSquareFeet",
    "MiddleOrJuniorSchoolDistrict",
)

# Fields of the sold feed, in monthly file order.
SOLD_FIELDS = (
    "BuyerAgentAOR",
    "ListAgentAOR",
    "Flooring",
    "ViewYN",
    "WaterfrontYN",
    "BasementYN",
    "PoolPrivateYN",
    *SHARED_FIELDS,
    "OriginatingSystemName",
    "OriginatingSystemSubName",
)

# Fields that appear twice in the header of a downloaded listing file.
REPEATED_LISTING_FIELDS = (
    "PropertyType",
    "ListAgentFirstName",
    "DaysOnMarket",
    "LivingArea",
    "Longitude",
    "Latitude",
    "ListPrice",
    "ListAgentLastName",
    "CloseDate",
    "BuyerOfficeName",
    "UnparsedAddress",
)

# All fields arrive as strings. These columns are parsed as dates and numbers.
DATE_COLUMNS = (
    "close_date",
    "purchase_contract_date",
    "listing_contract_date",
    "contract_status_change_date",
)
NUMBER_COLUMNS = (
    "original_list_price",
    "list_price",
    "close_price",
    "living_area",
    "days_on_market",
    "bedrooms_total",
    "bathrooms_total_integer",
    "year_built",
    "garage_spaces",
    "lot_size_square_feet",
    "latitude",
    "longitude",
)

# Numeric columns used for profiling and outlier detection.
KEY_MEASURES = ("close_price", "living_area", "days_on_market")

# Ingestion metadata columns, as opposed to property attributes.
LOAD_COLUMNS = ("row_id", "line_id", "file_month", "loaded_at")

RESIDENTIAL = "Residential"
ACTIVE = "Active"
CLOSED = "Closed"
OFF_MARKET = ("Expired", "Canceled", "Withdrawn")

DUPLICATE_COLUMN_SUFFIX = "_1"

_WORD_BOUNDARY_PATTERN = re.compile(
    r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|\W+"
)


def column_name(field: str) -> str:
    """Convert a field to snake_case: `MLSAreaMajor` to `mls_area_major`, `City.1` to `city_1`."""
    return _WORD_BOUNDARY_PATTERN.sub("_", field).lower()


# CSV header names for feed columns and for derived columns that follow the feed's naming style.
_FIELD_NAMES = {
    column_name(field + suffix): field + suffix
    for field in (*SOLD_FIELDS, "SchoolDistrictName")
    for suffix in ("", ".1", "_outlier_flag")
}


def field_name(column: str) -> str:
    """Return the feed field name for a column. Most derived column names are returned unchanged."""
    return _FIELD_NAMES.get(column, column)


@dataclass(frozen=True)
class Feed:
    """Schema and configuration of a source feed."""

    name: str
    dataset: str
    table: str
    file_stem: str
    fields: tuple[str, ...]
    date_field: str
    repeated_fields: tuple[str, ...] = ()
    required_status: str | None = None

    @property
    def columns(self) -> list[str]:
        return [column_name(field) for field in self.fields]

    @property
    def date_column(self) -> str:
        """Name of the date column used to assign a record to a month."""
        return column_name(self.date_field)


LISTINGS = Feed(
    name="listing",
    dataset="listings",
    table="listing_records",
    file_stem="Listing",
    fields=SHARED_FIELDS,
    date_field="ListingContractDate",
    repeated_fields=REPEATED_LISTING_FIELDS,
)
SOLD = Feed(
    name="sold",
    dataset="sold",
    table="sold_records",
    file_stem="Sold",
    fields=SOLD_FIELDS,
    date_field="CloseDate",
    required_status=CLOSED,
)
FEEDS = (LISTINGS, SOLD)
