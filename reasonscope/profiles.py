"""Site profiles: which sites a job covers and how their comments are read and classified.

A profile is data, not a code path: the Spanish-language sites (HSP) and the Portuguese site
(MLB) run the same jobs with different values.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SwapRule:
    """Swap the two likeliest reasons when the runner-up is ``second``, the winner is one of
    ``firsts`` and the probability gap is at most ``max_gap``."""

    second: str
    firsts: tuple[str, ...]
    max_gap: float


@dataclass(frozen=True)
class Profile:
    name: str
    sites: tuple[str, ...]
    language: str
    stem: bool
    label_column: str
    excluded_labels: tuple[str, ...]
    outlier_phrases: tuple[str, ...] = ()
    swap_rules: tuple[SwapRule, ...] = field(default_factory=tuple)


# Spanish-language marketplace sites.
HSP_SITES = ("MLM", "MLA", "MLC", "MCO", "MPE", "MLU", "MEC")

HSP = Profile(
    name="HSP",
    sites=HSP_SITES,
    language="spanish",
    stem=True,
    label_column="DETRACTION_REASON",
    # labels that are not a reason the classifier learns
    excluded_labels=("Outlier", "Otros"),
    # normalised texts that carry no reason; they are answered without the model
    outlier_phrases=("tod bien", "nad", "tod", "si", "no", "no se", "sin comentari", "mejor"),
    swap_rules=(
        SwapRule("Costo del envío", ("Demoras en la entrega", "Precio del producto"), 0.3),
        SwapRule("Problemas en el retiro en sucursal", ("Demoras en la entrega",), 0.45),
    ),
)

MLB = Profile(
    name="MLB",
    sites=("MLB",),
    language="portuguese",
    stem=False,
    label_column="review",
    excluded_labels=("Outlier", "Otros motivos", "Ambiguo", "Problemas en el retiro en sucursal"),
)

PROFILES = {"HSP": HSP, "MLB": MLB}


def profile_for_site(site: str) -> Profile:
    """Any site but MLB selects the Spanish profile."""
    return MLB if site == "MLB" else HSP


def get(name_or_profile) -> Profile:
    if isinstance(name_or_profile, Profile):
        return name_or_profile
    return PROFILES[name_or_profile]
