"""Schemas for the billing records.

The ``*_FIELDS`` dictionaries map each JSON key, in the billing service's original casing, to its
Spark type. Column names are always the lowercased keys.
"""

from collections.abc import Mapping

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
COUNT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()

AMOUNT = DecimalType(24, 10)
"""An amount or quantity on an invoice line."""
TOTAL = DecimalType(38, 10)
"""An exact sum of line amounts."""
SUBTOTAL = DecimalType(35, 10)
"""An intermediate sum. At maximum precision, Spark would reduce the scale on add or subtract."""
CENTS = DecimalType(38, 2)
"""A reported amount."""
COST = DecimalType(38, 6)
"""The metered cost of usage."""


def table_schema(fields: Mapping[str, DataType]) -> StructType:
    """Build a schema of nullable columns named after the lowercased keys of ``fields``."""
    return StructType(
        [StructField(key.lower(), data_type) for key, data_type in fields.items()]
    )


INVOICE_FIELDS = {
    "id": TEXT,
    "billingPeriodStartDate": TEXT,
    "billingPeriodEndDate": TEXT,
    "documentType": TEXT,
    "amendsOf": TEXT,
}

LINE_FIELDS = {
    "customerId": TEXT,
    "customerName": TEXT,
    "subscriptionId": TEXT,
    "skuName": TEXT,
    "chargeType": TEXT,
    "unitPrice": AMOUNT,
    "quantity": AMOUNT,
    "subtotal": AMOUNT,
    "taxTotal": AMOUNT,
    "totalForCustomer": AMOUNT,
    "chargeStartDate": TEXT,
    "chargeEndDate": TEXT,
    "subscriptionStartDate": TEXT,
    "subscriptionEndDate": TEXT,
    "priceAdjustmentDescription": TEXT,
    "attributes": table_schema({"kind": TEXT}),
    "productQualifiers": ArrayType(TEXT),
}

# The 52 keys of a daily usage export, in the order of the usage table's columns.
USAGE_FIELDS = {
    "PartnerId": TEXT,
    "PartnerName": TEXT,
    "CustomerId": TEXT,
    "CustomerName": TEXT,
    "CustomerDomainName": TEXT,
    "CustomerCountry": TEXT,
    "MpnId": TEXT,
    "Tier2MpnId": TEXT,
    "ProductId": TEXT,
    "SkuId": TEXT,
    "AvailabilityId": TEXT,
    "SkuName": TEXT,
    "ProductName": TEXT,
    "PublisherName": TEXT,
    "PublisherId": TEXT,
    "SubscriptionDescription": TEXT,
    "SubscriptionId": TEXT,
    "ChargeStartDate": TIMESTAMP,
    "ChargeEndDate": TIMESTAMP,
    "UsageDate": DATE,
    "MeterType": TEXT,
    "MeterCategory": TEXT,
    "MeterId": TEXT,
    "MeterSubCategory": TEXT,
    "MeterName": TEXT,
    "MeterRegion": TEXT,
    "Unit": TEXT,
    "ResourceLocation": TEXT,
    "ConsumedService": TEXT,
    "ResourceGroup": TEXT,
    "ResourceURI": TEXT,
    "ChargeType": TEXT,
    "UnitPrice": DOUBLE,
    "Quantity": DOUBLE,
    "UnitType": TEXT,
    "BillingPreTaxTotal": DOUBLE,
    "BillingCurrency": TEXT,
    "PricingPreTaxTotal": DOUBLE,
    "PricingCurrency": TEXT,
    "ServiceInfo1": TEXT,
    "ServiceInfo2": TEXT,
    "Tags": TEXT,
    "AdditionalInfo": TEXT,
    "EffectiveUnitPrice": DOUBLE,
    "PCToBCExchangeRate": DOUBLE,
    "PCToBCExchangeRateDate": TIMESTAMP,
    "EntitlementId": TEXT,
    "EntitlementDescription": TEXT,
    "PartnerEarnedCreditPercentage": DOUBLE,
    "CreditPercentage": DOUBLE,
    "CreditType": TEXT,
    "BenefitType": TEXT,
}

# Manifests also contain an access token. It is omitted here so it is never written to a table.
MANIFEST_FIELDS = {
    "id": TEXT,
    "createdDateTime": TIMESTAMP,
    "schemaVersion": TEXT,
    "dataFormat": TEXT,
    "partitionType": TEXT,
    "eTag": TEXT,
    "partnerTenantId": TEXT,
    "rootDirectory": TEXT,
    "blobCount": COUNT,
    "blobs": ArrayType(StructType().add("name", TEXT).add("partitionValue", TEXT)),
}

MAX_FIELDS = 10_000
"""The maximum number of field or category names that a job turns into columns."""

_OTHER_VALUE = table_schema({"text_value": TEXT, "json_value": TEXT})

INVOICES = table_schema({"src_pos": COUNT, **INVOICE_FIELDS})
LINES = table_schema({"line_id": COUNT, "invoiceid": TEXT, **LINE_FIELDS})
STORED_LINES = StructType(
    [*LINES, StructField("other_fields", MapType(TEXT, _OTHER_VALUE))]
)
"""Invoice lines plus a map of undeclared fields, with scalars as text and nested values as JSON."""
USAGE = table_schema({**USAGE_FIELDS, "billing_month": DATE})
LISTING_PAGES = table_schema({"page_no": COUNT, "fetched_at": TIMESTAMP, "body": TEXT})
FETCH_PAGES = table_schema(
    {
        "page_id": COUNT,
        "fetch_id": COUNT,
        "invoiceid": TEXT,
        "page_no": COUNT,
        "fetched_at": TIMESTAMP,
        "body": TEXT,
    }
)
MANIFESTS = table_schema(
    {
        **MANIFEST_FIELDS,
        "blobs": ArrayType(table_schema({"name": TEXT, "partitionValue": TEXT})),
    }
)
EXPORT_LINES = table_schema(
    {"line_id": COUNT, "rootdirectory": TEXT, "blob_name": TEXT, "line_text": TEXT}
)

TABLES = {
    "invoices": INVOICES,
    "invoice_pages": LISTING_PAGES,
    "invoice_lines": LINES,
    "line_pages": FETCH_PAGES,
    "usage_pages": FETCH_PAGES,
    "daily_usage": USAGE,
    "export_manifests": MANIFESTS,
    "export_lines": EXPORT_LINES,
}
