"""Validate and parse formatted strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    coalesce,
    concat,
    concat_ws,
    conv,
    floor,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    rtrim,
    shiftright,
    str_to_map,
    struct,
    substring,
    substring_index,
    translate,
    trim,
    try_element_at,
    try_multiply,
    when,
    zip_with,
)

from postloom.functions.columns import ColumnOrName, as_column
from postloom.functions.text import SPACE, anchor_pattern, ascii_lower, full_match

DECIMAL_NUMBER = r"-?\d+(?:\.\d+)?"
HEX = "[0-9A-Fa-f]"

MAX_EMAIL_LENGTH = 2048
EMAIL_ATOM = "[A-Za-z0-9_%+-]++"
DOMAIN_LABEL = "(?!-)[A-Za-z0-9-]++(?<!-)"
EMAIL = rf"{EMAIL_ATOM}(?:\.{EMAIL_ATOM})*+@{DOMAIN_LABEL}(?:\.{DOMAIN_LABEL})++"

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
IPV4 = rf"{OCTET}(?:\.{OCTET}){{3}}"
HEXTET = f"{HEX}{{1,4}}"

UUID = f"{HEX}{{32}}|{HEX}{{8}}(?:-{HEX}{{4}}){{3}}-{HEX}{{12}}"

# Capture groups: scheme, host, port.
URL = (
    rf"([A-Za-z]+)://(?:[^/?#@{SPACE}]*@)?([A-Za-z0-9.-]+|\[[0-9A-Fa-f:]+\])"
    rf"(?::(\d+))?(?:[/?#][^{SPACE}]*)?"
)
MAX_PORT = 65_535

# Capture groups: integer digits, fractional digits, unit.
BYTE_SIZE = r" *+(?=\.?\d)(\d*+)(?:\.(\d++))? *+([A-Za-z]*+) *+"

# Maps each card brand to its prefix pattern and valid number lengths.
CARD_BRANDS = {
    "Visa": ("4", (13, 16, 19)),
    "Mastercard": ("5[1-5]", (16,)),
    "American Express": ("3[47]", (15,)),
}


def email_address(text: ColumnOrName) -> Column:
    """Extract the address from 'local@domain' or 'Name <local@domain>', lowercasing the domain."""
    address = regexp_replace(trim(text), anchor_pattern("[^<>]*+<([^<>]*+)>"), "$1")
    local_part = substring_index(address, "@", 1)
    domain = substring_index(address, "@", -1)
    is_valid = (length(text) <= MAX_EMAIL_LENGTH) & full_match(address, EMAIL)
    return when(is_valid, concat_ws("@", local_part, ascii_lower(domain)))


def ip_version(text: ColumnOrName) -> Column:
    """Return the version (4 or 6) of a standard IP address without a zone, brackets or prefix."""
    # An IPv4 suffix counts as two hextets, and '::' replaces at least one of the eight.
    hextets = regexp_replace(text, rf":{IPV4}\z", ":0:0")
    side_pattern = f"(?:{HEXTET}(?::{HEXTET}){{0,6}})?"
    is_full_ipv6 = full_match(hextets, f"{HEXTET}(?::{HEXTET}){{7}}")
    is_compressed_ipv6 = full_match(hextets, f"{side_pattern}::{side_pattern}") & (
        regexp_count(hextets, lit(HEXTET)) < 8
    )
    return when(full_match(text, IPV4), 4).when(is_full_ipv6 | is_compressed_ipv6, 6)


def normalize_uuid(text: ColumnOrName) -> Column:
    """Convert a plain or hyphenated UUID to lowercase hyphenated form."""
    digits = translate(text, "ABCDEF-", "abcdef")
    hyphenated = regexp_replace(
        digits, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5"
    )
    return when(full_match(text, UUID), hyphenated)


def uuid_version(uuid: ColumnOrName) -> Column:
    """Return the version of a hyphenated UUID as an integer."""
    return conv(substring(uuid, 15, 1), 16, 10).cast("int")


def url_parts(text: ColumnOrName) -> Column:
    """Parse a valid URL into a struct of lowercase scheme, lowercase host and explicit port."""
    scheme, host, port_text = (
        regexp_extract(text, anchor_pattern(URL), group) for group in (1, 2, 3)
    )
    port = when(port_text != "", port_text.try_cast("int"))
    parts = struct(
        ascii_lower(scheme).alias("scheme"),
        ascii_lower(host).alias("host"),
        port.alias("port"),
    )
    return when((scheme != "") & ((port_text == "") | (port <= MAX_PORT)), parts)


def base64_length(text: ColumnOrName) -> Column:
    """Return the decoded length in bytes of a standard, padded base64 string."""
    is_valid = full_match(text, "[A-Za-z0-9+/]*+={0,2}") & (length(text) % 4 == 0)
    sextet_count = length(rtrim(text, lit("="))).cast("long")
    return when(is_valid, shiftright(sextet_count * 6, 3))


def _bits_per_unit() -> dict[str, int]:
    bits = {"": 8, "b": 8, "bit": 1}
    for power, prefix in enumerate("kmgtpe", start=1):
        bits[prefix] = bits[f"{prefix}b"] = 8 * 1000**power
        bits[f"{prefix}ib"] = 8 * 1024**power
        bits[f"{prefix}bit"] = 1000**power
        bits[f"{prefix}ibit"] = 1024**power
    return bits


def byte_size(text: ColumnOrName) -> Column:
    """Parse a size such as '1.5 MB', '2KiB' or '12 Mbit' to whole bytes; null on 64-bit overflow.

    The fractional part is multiplied digit by digit from right to left to stay exact at any length.
    """
    decimal_type = "decimal(38,0)"
    integer, fraction, unit = (
        regexp_extract(text, anchor_pattern(BYTE_SIZE), g) for g in (1, 2, 3)
    )
    unit_mapping = ",".join(f"{name}:{bits}" for name, bits in _bits_per_unit().items())
    unit_bits = try_element_at(str_to_map(lit(unit_mapping)), ascii_lower(unit)).cast(
        decimal_type
    )

    digits = regexp_extract_all(reverse(fraction), lit(r"\d"), 0).cast("array<int>")
    products = zip_with(
        digits, array_repeat(unit_bits, length(fraction)), lambda a, b: a * b
    )
    fraction_bits = aggregate(
        products,
        lit(0).cast(decimal_type),
        lambda carry, bits: floor((bits + carry) / 10).cast(decimal_type),
    )
    integer_bits = try_multiply(
        concat(lit("0"), integer).try_cast("decimal(20,0)"), unit_bits
    )
    size = floor((integer_bits.try_cast("decimal(21,0)") + fraction_bits) / 8)
    return when(full_match(text, BYTE_SIZE), size.try_cast("bigint"))


def card_brand(number: ColumnOrName) -> Column:
    """Return the card brand matching the number's prefix, or 'other'."""
    number = as_column(number)
    brand_cases = [
        when(number.rlike(f"^{prefix}"), brand)
        for brand, (prefix, _) in CARD_BRANDS.items()
    ]
    return coalesce(*brand_cases, lit("other"))


def length_suits_brand(number: ColumnOrName) -> Column:
    """Check whether a card number's length is valid for its brand. Unknown brands always pass."""
    number = as_column(number)
    length_checks = [
        when(number.rlike(f"^{prefix}"), length(number).isin(*lengths))
        for prefix, lengths in CARD_BRANDS.values()
    ]
    return coalesce(*length_checks, lit(True))


def mask_card_number(number: ColumnOrName) -> Column:
    """Mask all but the first six and last four digits of a card number with '*'."""
    return regexp_replace(number, r"(?<=\d{6})\d(?=\d{4})", "*")


def mask_secret(secret: ColumnOrName) -> Column:
    """Replace a secret with ten '*', also hiding its length. Empty and null values are kept."""
    secret = as_column(secret)
    return when(secret != "", "*" * 10).when(secret == "", "")
