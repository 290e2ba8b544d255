"""Coded values of the clinical data model.

The values are the concept, encounter-type, program and state codes used by the clinic databases, and the
Portuguese labels that the central tables carry. They are grouped in one frozen dataclass so that every job
can take a different dictionary as an argument.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Codebook:
    # Encounter types: consultations, pharmacy pickup, laboratory, summary record.
    consultation_types: tuple[int, ...] = (6, 9)
    pickup_type: int = 18
    lab_type: int = 13
    summary_type: int = 53
    # Concepts.
    regimen_concept: int = 1255          # ART plan; answered 1256 when therapy starts
    regimen_start_answer: int = 1256
    start_date_concept: int = 1190       # recorded ART start date
    next_visit_concept: int = 1410       # next consultation date
    next_pickup_concept: int = 5096      # next drug pickup date
    viral_load_numeric_concept: int = 856
    viral_load_coded_concept: int = 1305
    cause_of_death_concept: int = 5002
    death_name_locale: str = "pt"
    # Programs and program states.
    art_program: int = 2
    state_labels: dict[int, str] = field(default_factory=lambda: {
        6: "ACTIVO NO PROGRAMA",
        7: "TRANSFERIDO PARA",
        8: "SUSPENSO",
        9: "ABANDONO",
        10: "OBITOU",
        29: "TRANSFERIDO DE",
    })
    exit_states: tuple[int, ...] = (7, 8, 9, 10)
    transfer_out_state: int = 7
    transfer_in_state: int = 29
    # Coded viral-load answers and their labels.
    viral_load_labels: dict[int, str] = field(default_factory=lambda: {
        1306: "Nivel baixo de detencao",
        23814: "Indectetavel",
        23905: "Menor que 10 copias/ml",
        23906: "Menor que 20 copias/ml",
        23907: "Menor que 40 copias/ml",
        23908: "Menor que 400 copias/ml",
        23904: "Menor que 839 copias/ml",
    })
    # Person attributes.
    phone_attribute_type: int = 9
    other_phone_attribute_type: int = 8
    phone_attribute_label: str = "telefone"
    national_id_type: int = 2
    # Retention.
    grace_days: int = 28
    active_label: str = "ACTIVO EM TARV"
    lost_label: str = "ABANDONO NAO NOTIFICADO"
    numeric_result_label: str = "Numerico"
    coded_result_label: str = "Qualitativa"
    # Site settings.
    default_location_property: str = "default_location"

    @property
    def start_signal_types(self) -> tuple[int, ...]:
        return (*self.consultation_types, self.pickup_type)

    @property
    def start_date_types(self) -> tuple[int, ...]:
        return (*self.consultation_types, self.pickup_type, self.summary_type)

    @property
    def appointment_types(self) -> tuple[int, ...]:
        return (*self.consultation_types, self.pickup_type)

    @property
    def viral_load_types(self) -> tuple[int, ...]:
        return (*self.consultation_types, self.lab_type, self.summary_type)

    @property
    def viral_load_concepts(self) -> tuple[int, ...]:
        return (self.viral_load_numeric_concept, self.viral_load_coded_concept)


DEFAULT_CODEBOOK = Codebook()
