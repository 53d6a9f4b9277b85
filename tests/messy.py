"""Generate a small synthetic dataset with a much higher corruption rate than real data.

Low-cardinality values make ties, duplicates and key collisions common, and rows are skewed toward one facility.
"""

import csv
import io
import random

from tests.samples import SCHEMAS, day

FACILITY_COUNT = 120

TOPICS = {
    "complications_2026": "Complications_and_Deaths",
    "infections_2026": "HAIs",
    "readmissions_2026": "Readmissions_Reduction_Program",
    "spending_2026": "Payment_and_Value_of_Care",
    "timely_care_2026": "Timely_and_Effective_Care",
    "hac_program_2026": "HAC_Reduction_Program",
}
MEASURE_CODES = {
    "complications_2026": [
        f"MORT_30_{suffix}" for suffix in ("AMI", "HF", "COPD", "STK", "PNEU")
    ],
    "infections_2026": [
        "HAI_1_SIR",
        "HAI_2_SIR",
        "HAI_5_SIR",
        "HAI_5_SEEN",
        "HAI_5_DUE",
        "SIR",
        "X_SIR_SEEN",
    ],
    "readmissions_2026": ["BACK-30-AMI", "back 30 hf"],
    "spending_2026": ["SPEND-1"],
    "timely_care_2026": ["WAIT_4a", "WAIT_4a__SAMPLE"],
}
HEADERS = {
    "facility_id": "Facility ID",
    "measure_id": "Measure ID",
    "city_town": "City/Town",
    "zip_code": "ZIP Code",
    "county_parish": "County/Parish",
    "care_condition": "Condition",
    "number_of_discharges": "Number of Discharges",
}
TEXT_VALUES = {
    "measure_name": [
        "AMI deaths",
        "heart FAILURE\ndeaths",
        "After COPD",
        "Stroke, all",
        " AMI",
        "ſtroKe",
    ],
    "name": [
        "ELM HOSPITAL",
        "Elm Hospital",
        "ELMS HOSPITAL",
        "OAK",
        'The "Old", Wing\\',
        "É\U0001f3e5",
        "Ａ",
    ],
    "address": [
        f"{n} {street}"
        for n in range(25)
        for street in ("Elm St", "ELM ST.", "Mill\r\nLane")
    ],
    "city": ["AVON", "Avon ", "BREE"],
    "state": ["AA", "AA", "BB", "BB", "CC"],
    "zip_code": ["01234", "1234", "55555"],
    "county": ["Straße", "north", "NORTH"],
    "phone": ["0000000000", "12345"]
    + [
        template % n
        for n in range(10, 99)
        for template in ("55501000%d", "(555) 010-00%d")
    ],
    "type": ["General", "General", "Rural"],
    "ownership": ["Government-Local", "Government - Local"] * 3
    + ["Government \xa0Federal", "government-local"],
    "emergency": ["Yes", "No", "yes"],
    "payment": ["Yes", "Yes", "No", "No", "No", "yes"],
    "footnote": ["1", "1, 5", "5,1,1", ",", "NA, 7", None],
    "date": ["01/01/2025"],
    "lat": ["40.1", "40.2", "40.9", "89.9", "-90", "95"],
    "lon": ["179.9", "-179.9", "180", "10", "181"],
}
MISSING_VALUES = [None, None, "", "N/A", "NULL", "nan", " nan ", " N/A", " ", "\u3000"]
NON_NUMERIC_VALUES = [
    "Not Available",
    " Too Few to Report",
    "1,234",
    "12%",
    "1d",
    "inf",
    "1e999",
    "0x1p3",
    "1_0",
    ".",
    "٣",
]
NUMERIC_VALUES = [
    "0",
    "-0",
    "1",
    "1.0",
    "1.",
    ".5",
    "+2",
    "2.5",
    "1.005",
    "3e0",
    "-1",
    "4.25",
    "7",
    "0.125",
] * 2 + ["250"]


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    generator = _MessyDataGenerator(random.Random(seed))
    tables = {
        name: generator.extract(name)
        for name in SCHEMAS
        if "row_no" in SCHEMAS[name].names
    }
    return {
        **tables,
        "extract_files": generator.downloads(90),
        "score_revisions": generator.revisions(700),
    }


class _MessyDataGenerator:
    def __init__(self, rng: random.Random):
        self.chance, self.pick = rng, rng.choice

    def spoil(self, text: str | None) -> str | None:
        draw = self.chance.random()
        if draw < 0.07 or text is None:
            return self.pick(MISSING_VALUES)
        return self.pick([" %s", "%s\t", "\xa0%s\n"]) % text if draw < 0.13 else text

    def facility(self, low: int = 0, high: int = FACILITY_COUNT) -> str:
        facility_id = (
            50 if self.chance.random() < 0.2 else self.chance.randrange(low, high)
        )
        return self.pick(
            [str(facility_id), f"{facility_id:06d}"] * 20
            + ["1234567", "12a", "12A", "-5"]
        )

    def code(self, table: str) -> str:
        code = self.pick(MEASURE_CODES[table])
        return self.pick(
            [code] * 12 + [code.lower(), code.replace("_", "-") + "*", "--"]
        )

    def cell(self, table: str, column: str) -> str | None:
        if column == "provider_number":
            return self.facility(
                -5 if table == "outcomes_2011" else 0, FACILITY_COUNT - 20
            )
        if column == "facility_id":
            return self.facility(20)
        if column == "measure_id" or (table, column) == (
            "readmissions_2026",
            "measure_name",
        ):
            return self.code(table)
        if column == "hospital":
            templates = ["A (EAST) (%s)", "(%s)", "NA ( %s )", "B\nC(%s)"] * 4 + [
                "OPEN (%s",
                "((%s))",
                "%s ( )",
            ]
            return self.pick(templates) % self.facility(0, FACILITY_COUNT + 5)
        if column == "topic":
            return self.pick(["HAIs", "Complications_and_Deaths"])
        text_values = next(
            (
                values
                for substring, values in TEXT_VALUES.items()
                if substring in column
            ),
            None,
        )
        return self.pick(
            text_values
            or (NON_NUMERIC_VALUES if self.chance.random() < 0.07 else NUMERIC_VALUES)
        )

    def row(self, table: str) -> dict:
        return {
            column: self.spoil(self.cell(table, column))
            for column in SCHEMAS[table].names[1:]
        }

    def extract(self, table: str) -> list[dict]:
        num_rows = 2 * FACILITY_COUNT * len(MEASURE_CODES.get(table, [None]))
        return [
            {"row_no": row_no, **self.row(table)}
            for row_no in self.chance.sample(range(-9, 3 * num_rows), num_rows)
        ]

    def csv_text(self, table: str) -> str | None:
        columns = [
            column for column in SCHEMAS[table].names[1:] if self.chance.random() < 0.93
        ]
        self.chance.shuffle(columns)
        header = [
            self.pick(["%s"] * 5 + [" %s\t"])
            % HEADERS.get(c, c.replace("_", " ").title())
            for c in columns
        ]
        extra_headers = self.chance.sample(
            ["", "", "Unnamed: 0", "Target (%)", "target", "%", "score", "a,\nb"], 2
        )
        records = [
            [row[c] for c in columns] + ["1", "2"]
            for row in map(self.row, [table] * self.chance.randrange(9))
        ]
        buffer = io.StringIO()
        quoting = self.pick([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        line_terminator = self.pick(["\n", "\r\n", "\n\n"])
        ragged_records = [record[: self.pick([99] * 6 + [1, 5])] for record in records]
        csv.writer(buffer, quoting=quoting, lineterminator=line_terminator).writerows(
            [header + extra_headers, *ragged_records]
        )
        text = buffer.getvalue()
        malformed_variants = [
            None,
            "",
            "\ufeff\r\n",
            text + '"',
            text + "a\rb",
            text + "," * 40,
            "State," + text,
            text[:-30],
        ]
        return self.pick(
            [text, text.rstrip("\r\n"), "\ufeff" + text, "\n" + text] * 7
            + malformed_variants
        )

    def downloads(self, count: int) -> list[dict]:
        return [
            {
                "file_id": file_id,
                "topic": self.pick(
                    [TOPICS[table]] * 20 + [None, "hais", "Legacy_2011"]
                ),
                "file_name": "page.csv",
                "received_at": day(self.chance.randrange(6)),
                "csv_text": self.csv_text(table),
            }
            for file_id, table in enumerate(
                self.chance.choices(list(TOPICS), k=count), -3
            )
        ]

    def revisions(self, count: int) -> list[dict]:
        rows = []
        for revision_id in self.chance.sample(range(3 * count), count):
            table = self.pick(
                ["complications_2026"] * 4
                + ["infections_2026"] * 2
                + list(MEASURE_CODES)
            )
            revised_day = self.pick([6.5, 7.1, 30.999999, 31, 40, 100, 101, 121.5])
            rows.append(
                {
                    "revision_id": revision_id,
                    "facility_id": self.spoil(self.facility(40, FACILITY_COUNT + 5)),
                    "topic": self.spoil(TOPICS[table]),
                    "measure_id": self.spoil(
                        self.pick([self.code(table)] * 20 + ["NEW-CODE"])
                    ),
                    "score": self.spoil(self.pick(["1", "1.0", "7", "0.5", "junk"])),
                    "withdrawn": self.pick([False, False, False, None, True]),
                    "revised_at": self.pick([day(revised_day)] * 30 + [None]),
                    "received_at": day(
                        revised_day + self.pick([0, 0, 1, 1.0001, -0.5, 9, 69])
                    ),
                }
            )
        rows += self.chance.choices(rows, k=count // 5)
        self.chance.shuffle(rows)
        return rows
