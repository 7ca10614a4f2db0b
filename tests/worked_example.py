"""Synthetic input files of every type, small enough to verify the reports by hand."""

from tests.support import METER_HEADER

INPUT_FILES = {
    "customers/one.csv": [
        "account_id|service_address|naics",
        "A|1 A ST CA 93721-1234|221100",
        "B|2 B ST CA 93721|221100",
        "C|3 C ST CA 92701|221100",
    ],
    "customers/two.csv": [
        "account_id|service_address|naics",
        "D|4 D ST CA 93721|999999",
        "E|5 E ST CA 00000|221100",
        "F|6 F ST CA 93721|221100",
    ],
    "readings/one.csv": [
        f"{METER_HEADER}|status",
        "A|12/01/17|00:00:00|10|1|N",
        "A|12/01/17|00:15:00|2|0.0|Y",
        f"{METER_HEADER}|status",
        *(
            f"{account}|12/02/17|00:00:00|{kwh}|1|N"
            for account, kwh in zip("BCDE", (5, 3, 1, 1))
        ),
        "A|12/32/17|00:00:00|99|1|N",
        "A||00:00:00|99|1|N",
    ],
    "north.csv": ["year|month|countyCode|NAICS|kwh", "2017|12|6019|221100|100"],
    "south.csv": [
        "yr|mo|county|code|sales",
        "2017|12|6019|221100|50",
        "2017|1|6019|221100|7",
    ],
    "lookups/naics_2017.csv": [
        "naics|naics_description|major_sector|naics_category|naics_ab1",
        "221100|Power|Industrial|Utilities|U1",
    ],
    "lookups/zips.csv": [
        "zip|county|electric_utility_service_area",
        "93721|Fresno|North",
        "92701|Orange|South",
    ],
    "lookups/countycodes.csv": [
        "county_name|fips_county|state",
        "Fresno|6019000|California",
        "Orange|6059000|California",
        "Orange|12095000|Florida",
    ],
    "holidays.txt": ["no,date,day_name"],
    "landing/x/a.csv": [
        METER_HEADER,
        "A|12/01/17|00:00:00|4|1",
        "A|12/01/17|00:30:00|5|1",
        "|x",
    ],
}
