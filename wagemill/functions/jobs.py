"""Feature expressions for job codes, skills and salary, shared by postings and scoring requests."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    log1p,
    lower,
    regexp_count,
    regexp_extract_all,
    split,
    try_divide,
    when,
)

from wagemill.functions.numbers import to_indicator
from wagemill.functions.text import map_values, strip

# Mappings from the codes used in postings to descriptive labels.
EXPERIENCE_LABELS = {
    "EN": "entry_level",
    "MI": "mid_level",
    "SE": "senior",
    "EX": "executive",
}
EMPLOYMENT_LABELS = {
    "FT": "full_time",
    "PT": "part_time",
    "CT": "contract",
    "FL": "freelance",
}
REMOTE_LABELS = {0: "onsite", 50: "hybrid", 100: "remote"}

# Ordinal encoding of seniority. "lead" has no code, so no code maps to 3.
SENIORITY_BY_LABEL = {
    "entry_level": 0,
    "mid_level": 1,
    "senior": 2,
    "lead": 3,
    "executive": 4,
}
SENIORITY_BY_CODE = {
    code: SENIORITY_BY_LABEL[label] for code, label in EXPERIENCE_LABELS.items()
}
SENIORITY_RANKS = {**SENIORITY_BY_CODE, **SENIORITY_BY_LABEL}

# Matches one comma-separated token, excluding leading and trailing Unicode whitespace.
_SKILL_PATTERN = r"(?U)[^,\s](?:[^,]*[^,\s])?"


def seniority_rank(level: Column) -> Column:
    """Return the ordinal seniority rank of an experience code or label, or null if it is unknown."""
    return map_values(level, SENIORITY_RANKS)


def employment_flags(employment_type: Column) -> dict[str, Column]:
    """One-hot encode an employment type code or label. Contract work is the all-zero reference category."""
    return {
        f"emp_{label}": to_indicator(employment_type.isin(code, label))
        for code, label in EMPLOYMENT_LABELS.items()
        if label != "contract"
    }


def remote_flags(remote_ratio: Column) -> dict[str, Column]:
    """Return indicator columns for fully on-site and fully remote work. Both are 0 for hybrid work."""
    return {
        f"remote_{label}": to_indicator(remote_ratio == ratio)
        for ratio, label in REMOTE_LABELS.items()
        if label != "hybrid"
    }


def count_skills_in_text(skills: Column) -> Column:
    """Count the non-blank tokens in a comma-separated string. Null input gives 0."""
    skill_count = regexp_count(skills, lit(_SKILL_PATTERN))
    return coalesce(skill_count, lit(0)).cast("bigint")


def count_skills_in_list(skills: Column) -> Column:
    """Count the non-blank elements of an array. Null input gives 0."""
    skill_count = array_size(F.filter(skills, lambda skill: strip(skill) != ""))
    return coalesce(skill_count, lit(0)).cast("bigint")


def split_raw_skills(skills: Column) -> Column:
    """Split on a comma followed by a space, without trimming tokens or dropping empty ones."""
    return split(skills, ", ")


def parse_skill_names(skills: Column) -> Column:
    """Split on commas into trimmed, lowercase, non-empty skill names. Duplicates are kept."""
    return regexp_extract_all(lower(skills), lit(_SKILL_PATTERN), 0)


def log_salary(salary: Column) -> Column:
    """Return ``ln(1 + salary)``, or null for a negative salary. Use ``expm1`` to invert it."""
    return when(salary >= 0, log1p(salary))


def salary_per_year(salary: Column, years_experience: Column) -> Column:
    """Return salary per year of experience, including the current year, or null where undefined."""
    return try_divide(salary, years_experience + 1.0)
