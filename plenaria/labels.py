"""Portuguese labels used in event tables, reports and CSV files."""

# Bill outcomes in a session.
APPROVED = "Aprovado (Votação Simbólica)"
REJECTED = "Rejeitado"
REFERRED = "Encaminhado para Comissão"
DISCUSSING = "Em Discussão"
UNIDENTIFIED = "Não identificado"
STATUSES = (APPROVED, REJECTED, REFERRED, DISCUSSING, UNIDENTIFIED)

# Timeline icon for each status, with a default for any other status.
STATUS_MARKERS = {
    APPROVED: "✅",
    REJECTED: "❌",
    REFERRED: "📤",
    DISCUSSING: "💬",
    UNIDENTIFIED: "❓",
}
DEFAULT_STATUS_MARKER = "📋"

# Placeholders for an unknown attendance list and vote count.
NO_ROLL_CALL = "Chamada não identificada"
NO_VOTES = "N/A"

# Source of a session's date: the transcript body or the video title.
FROM_BODY = "corpo"
FROM_TITLE = "título"

# Full month names for parsing dates, and abbreviations for chart axes.
MONTH_NAMES = (
    "janeiro fevereiro março abril maio junho julho agosto setembro outubro novembro dezembro"
).split()
MONTH_LABELS = "Jan Fev Mar Abr Mai Jun Jul Ago Set Out Nov Dez".split()

# CSV headers for the seven event fields, the calendar columns and the council column.
EVENT_HEADINGS = {
    "session_date": "Data Sessão",
    "bill_id": "PL",
    "author": "Autor",
    "status": "Status",
    "votes": "Votos",
    "attendees": "Presentes",
    "source_file": "Fonte",
}
CALENDAR_HEADINGS = {
    "session_year": "Ano",
    "session_month": "Mês",
    "month_name": "Mês_Nome",
    "session_quarter": "Trimestre",
}
COUNCIL_HEADING = "Câmara"
