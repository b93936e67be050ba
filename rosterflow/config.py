"""Business rules of the roster model, kept as data so that a team can review them in one place.

Every rule here is configuration: the builders read it from a :class:`ModelConfig` and never
hard-code the values. The defaults are the rules the roster sheets follow today.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Modality names derived from the route code.
MULTIMARCA = "MULTIMARCA"
PITUTO = "PITUTO"
BREDEN = "BREDEN"
PROPAL = "PROPAL"
UNCLASSIFIED = "N/A"
NAMED_MODALITIES = (MULTIMARCA, PITUTO, BREDEN, PROPAL)

# Row types: a roster row either assigns a person or records a store state.
PERSON_ROW = "PERSONA"
STATE_ROW = "ESTADO"

# Canonical store states.
CLOSED = "CIERRE"
REMODEL = "REMODELACIÓN"
OPENING = "POR INAGURAR"
STORE_STATES = (CLOSED, REMODEL, OPENING)

# Services and the region placeholder.
CORE_SERVICE = "CORE SERVICE"
BREDEN_SERVICE = "BREDEN MASTER"
PROPAL_SERVICE = "PROPAL"
NO_REGION = "SIN REGIÓN"
OTHER_REGIONS = "OTRAS REGIONES"

# Route classification, first match wins. Each rule is (test, argument, modality) and is applied
# to the upper-cased, trimmed route:
#   equals PITUTO -> PITUTO; equals PROPAL -> PROPAL; starts with BR -> BREDEN;
#   characters 2-3 are MU -> MULTIMARCA; anything else -> N/A.
ROUTE_RULES = (
    ("equals", "PITUTO", PITUTO),
    ("equals", "PROPAL", PROPAL),
    ("prefix", "BR", BREDEN),
    ("chars_2_3", "MU", MULTIMARCA),
)

# Route values that record a store state instead of a person, with the state they map to.
STATE_ALIASES = {
    "CIERRE": CLOSED,
    "REMODELACIÓN": REMODEL,
    "REMODELACION": REMODEL,
    "POR INAGURAR": OPENING,
    "POR INAUGURAR": OPENING,
}

# Modality to operating service; modalities not listed belong to no service.
SERVICE_MAP = {
    MULTIMARCA: CORE_SERVICE,
    PITUTO: CORE_SERVICE,
    BREDEN: BREDEN_SERVICE,
    PROPAL: PROPAL_SERVICE,
}

# Capacity split: structural modalities run fixed routes, flexible ones cover demand.
STRUCTURAL_MODALITIES = (MULTIMARCA, BREDEN)
FLEXIBLE_MODALITIES = (PITUTO, PROPAL)

# Spanish month names in title case, January first.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Movement classes of the snapshot diffs.
POINT_NEW = "NUEVO"
POINT_REMOVED = "RETIRADO"
POINT_UP = "AUMENTA_FRECUENCIA"
POINT_DOWN = "DISMINUYE_FRECUENCIA"
POINT_SAME = "SIN_CAMBIO"
PERSON_IN = "ALTA_PERSONA"
PERSON_OUT = "BAJA_PERSONA"
PERSON_STAYS = "PERMANECE"
ASSIGNMENT_IN = "ALTA_ASIGNACION"
ASSIGNMENT_OUT = "BAJA_ASIGNACION"
ASSIGNMENT_UP = "AUMENTA_CARGA"
ASSIGNMENT_DOWN = "DISMINUYE_CARGA"
ASSIGNMENT_SAME = "SIN_CAMBIO"

# Store situations of the weekly registry and store change classes.
ACTIVE = "ACTIVO"
STATE_WITH_STAFF = "ESTADO_CON_ASIGNACIÓN"
STATE_WITHOUT_STAFF = "ESTADO_SIN_ASIGNACIÓN"
UNSTAFFED = "SIN_ASIGNACIÓN"
FIRST_RECORD = "PRIMER_REGISTRO"
STATE_CHANGED = "CAMBIA_ESTADO"
VOLUME_CHANGED = "CAMBIA_VOLUMEN"
PORTFOLIO_CHANGED = "CAMBIA_CARTERA"
STAFF_CHANGED = "CAMBIA_DOTACIÓN"
NO_CHANGE = "SIN_CAMBIO"

# How a client is served over time: in every week since the first, again after a gap, or no longer.
STABLE = "ESTABLE"
RECURRENT = "RECURRENTE"
TRANSITORY = "TRANSITORIO"


@dataclass(frozen=True)
class ModelConfig:
    """Rules and tolerances of one model build."""

    route_rules: tuple = ROUTE_RULES
    state_aliases: dict = field(default_factory=lambda: dict(STATE_ALIASES))
    service_map: dict = field(default_factory=lambda: dict(SERVICE_MAP))
    structural: tuple = STRUCTURAL_MODALITIES
    flexible: tuple = FLEXIBLE_MODALITIES
    # The period folder must start with a two-digit month number, a space, a hyphen and a space.
    period_folder_pattern: str = r"^[01][0-9] - "
    bridge_tolerance: float = 1e-9
    total_tolerance: float = 1e-4
    share_tolerance: float = 0.01
    top_regions: int = 8
    min_routes: int = 2
    top_k: int = 20
