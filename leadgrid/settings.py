"""Business constants shared by all jobs."""

# Places API request parameters, used for every cell.
BUSINESS_TYPES = ("restaurant", "catering_service", "hostel", "grocery_store")
SEARCH_RADIUS_M = 500.0
MAX_RESULTS = 20
REQUESTED_FIELDS = (
    "id",
    "displayName",
    "formattedAddress",
    "internationalPhoneNumber",
    "rating",
    "userRatingCount",
    "websiteUri",
    "googleMapsUri",
    "businessStatus",
    "location",
)

# Boundary polygon of the entire sales region, as (longitude, latitude) vertices.
TARGET_REGION = ((79.5, 13.5), (84.5, 13.5), (84.5, 18.5), (79.5, 18.5))

# Generic street words that can appear in the area segment of an address but are not area names.
STREET_WORDS = ("Line", "Road", "Lane", "Main", "Cross", "Street", "Extension")
COUNTRY = "India"

# Phone numbers: country dialling code, toll-free prefixes and the regex for a complete number.
DIALLING_CODE = "+91"
TOLL_FREE_PREFIXES = ("1800", "1860")
PHONE_PATTERN = r"\A\+91[0-9]{10}\z"

# Statuses that exclude a place from the leads table, and the expected statuses for a lead.
CLOSED_STATUSES = ("PERMANENTLY_CLOSED",)
EXPECTED_STATUSES = ("OPERATIONAL", "CLOSED_TEMPORARILY")
