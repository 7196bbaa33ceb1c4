"""Codes, names and field widths shared by the enrollment source and the feed recipients."""

from datetime import date

# Column names that most tables share.
MEMBER = "member_identifier"
VERSION_KEY = "source_member_version_key"
PLAN = "benefit_plan_identifier"
SPAN_START = "member_benefit_plan_start_date"
SPAN_END = "member_benefit_plan_end_date"
SPAN_KEY = (MEMBER, PLAN, SPAN_START)
SNAPSHOT_KEY = ("reference_date", "feed_code")
BATCH_ID = "insert_batch_id"

# The member version key column in the source tables.
SOURCE_VERSION_KEY = "member_history_fact_key"

# A date outside this inclusive range is a placeholder for "no date".
MIN_PLAUSIBLE_DATE = date(1900, 1, 1)
MAX_PLAUSIBLE_DATE = date(2100, 1, 1)

# Placeholder end dates that mark an enrollment or coverage span as open-ended.
OPEN_END_PLACEHOLDERS = (date(1800, 1, 1), date(3000, 1, 1))

# Source placeholder for an unknown ZIP or county.
UNKNOWN_PLACEHOLDER = "-"

# Address types.
HOME_ADDRESS = "Residential"
MAILING_ADDRESS = "Correspondence Override"
UNTYPED_ADDRESS = "UNKNOWN"
PO_BOX = "PO Box Address"
PRACTICE_ADDRESS = "SUPPLIER_LOCATION_PRACTICE"

# Identifier types: common member identifier prefix, client number and extended client number.
MEMBER_ID_PREFIX = "IT"
CLIENT_NUMBER = "IT002"
EXTENDED_CLIENT_NUMBER = "IT011"

# Phone types in order of preference.
PHONE_PREFERENCE = ("Home phone number", "Mobile", "Work Phone Number")

# The primary care relationship code, and the location prefix that marks a placeholder provider.
PRIMARY_CARE = "PCP"
PSEUDO_LOCATION = "Pseudo"

# Manually maintained member attributes.
NEWBORN = "Newborn"
DUPLICATE_RECORD = "Duplicate Invalid Record"
MERGED_INTO = "Merged Into"

# Plans and program with special handling in the eligibility rules.
FULL_SCOPE_PLAN = "MCAL001"
UNMET_SHARE_OF_COST_PLANS = ("MCAL011", "WR002")
WELLNESS_PROGRAM = "Wellness and Recovery"

# Codes used in the outbound enrollment record.
ACTIVE_STATUS = "A"
FULL_FILE = "FULL"
FULL_FILE_MAINTENANCE = "030"
PRIMARY_PAYER = "P"
BENEFITS_COORDINATED = "1"
LANGUAGE_USE_INDICATORS = {"SPOKEN": "7", "WRITTEN": "6"}
POLICIES_PER_RECORD = 5

# Outbound field widths, keyed by the conformed table and column that populate each field.
OUTBOUND_WIDTHS = {
    "member": {
        "last_name": 60,
        "first_name": 35,
        "middle_name": 25,
        "name_prefix": 10,
        "name_suffix": 10,
    },
    "address": {
        "address_line_1_text": 55,
        "address_line_2_text": 55,
        "city_name": 30,
        "zip_code": 5,
    },
    "ethnicity": {"ethnicity_code": 10},
    "provider": {"provider_organisation_name": 60, "provider_phone_number": 20},
    "other_insurance": {"carrier_name": 60},
}
OUTBOUND_PHONE_WIDTH = 20
