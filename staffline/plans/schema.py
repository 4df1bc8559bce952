"""The sixteen stored tables of the recruitment schema and their declared rules."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TYPES = {
    "smallint": T.ShortType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "string": T.StringType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
}


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, str], ...]
    id_col: str | None
    keys: tuple[tuple[str, ...], ...]
    limits: dict[str, int] = field(default_factory=dict)
    nullable: frozenset[str] = frozenset()
    # (column, parent table, parent column); one_to_one columns also allow one child per parent
    foreign_keys: tuple[tuple[str, str, str], ...] = ()
    one_to_one: tuple[str, ...] = ()
    # (rule name, SQL predicate that must hold; NULL counts as holding, as for CHECK constraints)
    checks: tuple[tuple[str, str], ...] = ()

    @property
    def primary_key(self) -> tuple[str, ...]:
        return (self.id_col,) if self.id_col else self.keys[0]

    def id_type(self) -> str:
        return dict(self.columns)[self.id_col]

    def schema(self, with_record_ts: bool = True) -> T.StructType:
        cols = list(self.columns) + ([("record_ts", "date")] if with_record_ts else [])
        return T.StructType([T.StructField(n, TYPES[t], True) for n, t in cols])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


ALLOWED_SENIORITY = ("junior", "middle", "senior", "intern")  # the only seniority levels the schema accepts

SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "recruiters",
            (("recruiter_id", "smallint"), ("first_name", "string"), ("last_name", "string"), ("email", "string"),
             ("additional_service_provider", "boolean")),
            "recruiter_id", (("email",),), {"first_name": 20, "last_name": 20, "email": 60},
        ),
        TableSpec(
            "additional_services",
            (("service_id", "smallint"), ("service_name", "string"), ("description", "string"), ("price", "smallint")),
            "service_id", (("service_name",), ("description",)), {"service_name": 40},
            checks=(("price_not_above_0", "price > 0"),),
        ),
        TableSpec("country", (("country_id", "smallint"), ("country", "string")), "country_id", (("country",),),
                  {"country": 100}),
        TableSpec(
            "city", (("city_id", "int"), ("city", "string"), ("country_id", "smallint")), "city_id",
            (("city", "country_id"),), {"city": 100}, foreign_keys=(("country_id", "country", "country_id"),),
        ),
        TableSpec(
            "candidates",
            (("candidate_id", "int"), ("first_name", "string"), ("last_name", "string"), ("birth_date", "date"),
             ("phone", "string"), ("email", "string"), ("city_id", "int")),
            "candidate_id", (("phone",), ("email",), ("first_name", "last_name", "birth_date")),
            {"first_name": 20, "last_name": 20, "phone": 12, "email": 60},
            foreign_keys=(("city_id", "city", "city_id"),),
        ),
        TableSpec(
            "candidate_details",
            (("candidate_details_id", "int"), ("candidate_id", "int"), ("education", "string"), ("skills", "string"),
             ("experience", "string")),
            "candidate_details_id", (("candidate_id",),), {"education": 100, "skills": 200, "experience": 200},
            nullable=frozenset({"experience"}), foreign_keys=(("candidate_id", "candidates", "candidate_id"),),
            one_to_one=("candidate_id",),
        ),
        TableSpec(
            "candidate_service_recruiter",
            (("service_id", "smallint"), ("recruiter_id", "smallint"), ("candidate_id", "int")),
            None, (("service_id", "recruiter_id", "candidate_id"),),
            foreign_keys=(("service_id", "additional_services", "service_id"),
                          ("recruiter_id", "recruiters", "recruiter_id"),
                          ("candidate_id", "candidates", "candidate_id")),
        ),
        TableSpec("companies", (("company_id", "int"), ("company_name", "string")), "company_id",
                  (("company_name",),), {"company_name": 200}),
        TableSpec(
            "seniority_level", (("job_seniority_id", "smallint"), ("seniority_level", "string")), "job_seniority_id",
            (("seniority_level",),), {"seniority_level": 20},
            checks=(("seniority_level_not_allowed", "seniority_level IN ('junior', 'middle', 'senior', 'intern')"),),
        ),
        TableSpec("job_category", (("job_category_id", "smallint"), ("job_category_name", "string")),
                  "job_category_id", (("job_category_name",),), {"job_category_name": 100}),
        TableSpec("application_status", (("application_status_id", "smallint"), ("status_name", "string")),
                  "application_status_id", (("status_name",),), {"status_name": 50}),
        TableSpec(
            "jobs",
            (("job_id", "int"), ("company_id", "int"), ("recruiter_id", "smallint"), ("job_category_id", "smallint"),
             ("job_name", "string"), ("job_seniority_id", "smallint"), ("valid_from", "date"), ("valid_till", "date"),
             ("city_id", "int")),
            "job_id", (("company_id", "job_name", "job_seniority_id"),), {"job_name": 200},
            foreign_keys=(("company_id", "companies", "company_id"), ("recruiter_id", "recruiters", "recruiter_id"),
                          ("job_category_id", "job_category", "job_category_id"),
                          ("job_seniority_id", "seniority_level", "job_seniority_id"), ("city_id", "city", "city_id")),
            checks=(("valid_from_not_after_2000_01_01", "valid_from > DATE'2000-01-01'"),
                    ("valid_till_not_after_valid_from", "valid_till > valid_from")),
        ),
        TableSpec(
            "job_details",
            (("job_details_id", "int"), ("job_id", "int"), ("description", "string"), ("requirements", "string"),
             ("compensation", "string")),
            "job_details_id", (("job_id",),), {"compensation": 20},
            foreign_keys=(("job_id", "jobs", "job_id"),), one_to_one=("job_id",),
        ),
        TableSpec(
            "applications",
            (("application_id", "int"), ("candidate_id", "int"), ("job_id", "int"),
             ("application_date", "timestamp_ntz"), ("application_status", "smallint")),
            "application_id", (("candidate_id", "job_id"),),
            foreign_keys=(("candidate_id", "candidates", "candidate_id"), ("job_id", "jobs", "job_id"),
                          ("application_status", "application_status", "application_status_id")),
        ),
        TableSpec(
            "interviews",
            (("interview_id", "int"), ("recruiter_id", "int"), ("application_id", "int"), ("interview_date", "date"),
             ("results", "string")),
            # (application_id, interview_date) is declared unique too, but it contains application_id.
            "interview_id", (("application_id",),),
            foreign_keys=(("recruiter_id", "recruiters", "recruiter_id"),
                          ("application_id", "applications", "application_id")),
            one_to_one=("application_id",),
        ),
        TableSpec(
            "offers",
            (("offer_id", "int"), ("interview_id", "int"), ("final_compensation", "smallint"), ("description", "string"),
             ("valid_till", "date")),
            "offer_id", (("interview_id",),),
            foreign_keys=(("interview_id", "interviews", "interview_id"),), one_to_one=("interview_id",),
            checks=(("final_compensation_not_above_500", "final_compensation > 500"),),
        ),
    ]
}

# Parents before children: the order in which a full load writes the tables.
LOAD_ORDER = [
    "recruiters", "additional_services", "country", "city", "candidates", "candidate_details",
    "candidate_service_recruiter", "companies", "seniority_level", "job_category", "application_status",
    "jobs", "job_details", "applications", "interviews", "offers",
]
