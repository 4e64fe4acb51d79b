"""Independent SQL statements of what the main reports return.

Each constant is plain SQL over the source tables registered as views under
their own names, for the default run instant (2026-03-02 06:00:00: window
2026-03-01 00:00:00 to 23:59:59, lookback cutoff 2025-03-02 06:00:00).  The
tests run them on an embedded SQL engine and compare with the Spark plans.
They are written with correlated subqueries and join-backs, deliberately
unlike the DataFrame plans, so that a shared mistake is unlikely.
"""

AS_OF = "TIMESTAMP '2026-03-02 06:00:00'"
WINDOW_START = "TIMESTAMP '2026-03-01 00:00:00'"
WINDOW_END = "TIMESTAMP '2026-03-01 23:59:59'"
LOOKBACK = "TIMESTAMP '2025-03-02 06:00:00'"
GRACE_CUTOFF = "TIMESTAMP '2026-03-01 06:00:00'"
SENTINEL = "'No_Security_Group_Besides_Affiliated Physicians Group'"

STATUS_LABEL = """CASE {c}
  WHEN 0 THEN 'No Document status' WHEN 1 THEN 'Incomplete,Appended'
  WHEN 2 THEN 'Complete,Appended' WHEN 3 THEN 'Final,Appended' WHEN 4 THEN 'Appended'
  WHEN 5 THEN 'Incomplete' WHEN 6 THEN 'Complete' WHEN 7 THEN 'Final'
  WHEN 8 THEN 'Cancelled' WHEN 9 THEN 'In-Progress' ELSE 'Check SCM' END"""

PROVIDER_ROSTER_SQL = f"""
SELECT p.GUID, p.DisplayName, i.IDCode, u.OccupationCode,
  coalesce((SELECT min(g.GroupDescription) FROM group_membership g
            WHERE g.UserGUID = p.GUID AND g.GroupDescription IS NOT NULL
              AND lower(rtrim(g.GroupDescription)) <> 'affiliated physicians group'
              AND (g.ExpiryDtm IS NULL OR g.ExpiryDtm > {AS_OF})), {SENTINEL}) AS Division
FROM care_provider p, provider_ident i, user_account u
WHERE i.ProviderGUID = p.GUID AND u.GUID = p.GUID
  AND p.Active = 1 AND i.Active = 1 AND u.Active = 1
  AND lower(rtrim(i.ProviderIDTypeCode)) = 'primary id'
  AND i.IDCode IS NOT NULL AND NOT starts_with(lower(rtrim(i.IDCode)), 'outref')
  AND lower(rtrim(u.OccupationCode)) IN ('clinical psychologist', 'physician',
      'physician assistant', 'licensed clinical social worker', 'nurse practitioner',
      'attending', 'resident')
  AND (u.ExpiryDtm IS NULL OR (u.ExpiryDtm > {GRACE_CUTOFF} AND u.ExpiryDtm > {WINDOW_START}))
"""

ROSTER_OF = "(SELECT GUID FROM ({roster}) r WHERE lower(rtrim(r.OccupationCode)) = '{occ}')"


def _roster_guids(occupation: str) -> str:
    return ROSTER_OF.format(roster=PROVIDER_ROSTER_SQL, occ=occupation)


DIVISION_GROUP = f"""g.GroupDescription IS NOT NULL
  AND lower(rtrim(g.GroupDescription)) <> 'affiliated physicians group'
  AND (g.ExpiryDtm IS NULL OR g.ExpiryDtm > {AS_OF})"""

USER_DIVISIONS_SQL = f"""
SELECT u.GUID,
  coalesce((SELECT min(g.GroupDescription) FROM group_membership g
            WHERE g.UserGUID = u.GUID AND {DIVISION_GROUP}), {SENTINEL}) AS Division,
  CAST((SELECT count(DISTINCT g.GroupDescription) FROM group_membership g
        WHERE g.UserGUID = u.GUID AND {DIVISION_GROUP}) AS INTEGER) AS n_groups
FROM user_account u
"""

ROSTER_ATTENDINGS_SQL = f"""
SELECT * FROM ({PROVIDER_ROSTER_SQL}) r WHERE lower(rtrim(r.OccupationCode)) = 'attending'
"""

ROSTER_IDENTIFIER_CONFLICTS_SQL = f"""
SELECT GUID, count(*) AS n_rows, count(DISTINCT IDCode) AS n_codes,
  min(IDCode) AS min_code, max(IDCode) AS max_code
FROM ({PROVIDER_ROSTER_SQL}) r GROUP BY GUID HAVING count(*) > 1
"""

OPEN_OR_RECENT_VISITS_SQL = f"""
SELECT GUID, ClientGUID, ChartGUID, ArcType, VisitStatus,
  coalesce(lower(rtrim(VisitStatus)) = 'adm', false) AS open
FROM client_visit
WHERE lower(rtrim(VisitStatus)) = 'adm' OR DischargeDtm > {LOOKBACK} OR CloseDtm > {LOOKBACK}
"""

ELIGIBLE_RECENT_NOTES_SQL = f"""
SELECT GUID, ClientGUID, ChartGUID, ClientVisitGUID, AuthoredProviderGUID, ArcType, AuthoredDtm
FROM client_document
WHERE AuthoredDtm > {LOOKBACK} AND IsCanceled = 0 AND EntryType IN (1, 4)
"""

VISIT_NOTE_MATCH_SQL = """
SELECT d.GUID AS DocumentGUID, v.GUID AS VisitGUID, d.ClientGUID, d.ChartGUID, d.ArcType
FROM client_document d, client_visit v
WHERE d.ClientGUID = v.ClientGUID AND d.ChartGUID = v.ChartGUID AND d.ClientVisitGUID = v.GUID
  AND d.ArcType = CASE WHEN v.ArcType = 99 THEN 0 ELSE v.ArcType END
"""

WINDOW_HISTORY = f"(SELECT * FROM document_history WHERE HistoryDtm BETWEEN {WINDOW_START} AND {WINDOW_END})"

NOTES_CHANGED_IN_WINDOW_SQL = f"""
SELECT ClientDocGUID, count(*) AS n_changes, count(DISTINCT UserGUID) AS n_users,
  min(HistoryDtm) AS first_change, max(HistoryDtm) AS last_change
FROM {WINDOW_HISTORY} h GROUP BY ClientDocGUID
"""

NOTE_TYPE_RESOLUTION_SQL = """
SELECT d.GUID AS DocumentGUID, t.GUID AS Document_Name_GUID,
  coalesce(c.SubCategoryName, c.MasterCategoryName, d.DocumentName) AS Note_Type
FROM client_document d JOIN care_document_type t ON t.GUID = d.PatCareDocGUID
LEFT JOIN review_category c ON c.GUID = t.DocReviewCategoryGUID AND c.Active = 1
"""

RESIDENT_AUTHORED_NOTES_SQL = f"""
SELECT GUID AS DocumentGUID, AuthoredProviderGUID,
  CASE WHEN AuthoredProviderGUID IN {_roster_guids('resident')} THEN 'Yes' ELSE 'No' END
    AS Resident_Involvement
FROM ({ELIGIBLE_RECENT_NOTES_SQL}) e
"""

QUALIFYING_OBSERVATION = f"""o.OwnerGUID = d.GUID AND o.ClientGUID = d.ClientGUID
  AND o.ChartGUID = d.ChartGUID AND o.IsCanceled = 0 AND o.RecordedDtm > {LOOKBACK}"""

NOTE_ATTESTATION_FLAGS_SQL = f"""
SELECT DocumentGUID, CASE WHEN n > 0 THEN 'Yes' ELSE 'No' END AS Attestation_Present,
  n AS n_attestations
FROM (SELECT d.GUID AS DocumentGUID,
        (SELECT count(*) FROM observation_param o WHERE {QUALIFYING_OBSERVATION}
           AND o.ObsMasterItemGUID IN (SELECT GUID FROM obs_catalog_item
               WHERE starts_with(lower(rtrim(Name)), 'uk attending attest stmt'))) AS n
      FROM client_document d) x
"""

SERVICE_VALUE = f"""FROM observation_param o JOIN obs_list_value lv
  ON lv.ClientGUID = o.ClientGUID AND lv.ParentGUID = o.ObservationDocumentGUID
  AND lv.Active = 1 AND lv.Value IS NOT NULL
  WHERE {QUALIFYING_OBSERVATION}
  AND o.ObsMasterItemGUID IN (SELECT GUID FROM obs_catalog_item
      WHERE lower(rtrim(Name)) = 'md doc document topic 2 rd')"""

NOTE_SERVICE_VALUES_SQL = f"""
SELECT d.GUID AS DocumentGUID, (SELECT min(lv.Value) {SERVICE_VALUE}) AS Service,
  (SELECT count(DISTINCT lv.Value) {SERVICE_VALUE}) AS n_values
FROM client_document d
"""

YESTERDAY_LAST_STATUS_SQL = f"""
WITH h AS {WINDOW_HISTORY}
SELECT DISTINCT h.ClientDocGUID, h.CreatedWhen AS Signed_Date,
  {STATUS_LABEL.format(c='h.DocumentStatusType')} AS Is_It_Finalized
FROM h WHERE h.CreatedWhen = (SELECT max(h2.CreatedWhen) FROM h h2
                              WHERE h2.ClientDocGUID = h.ClientDocGUID)
"""

LATE_HISTORY_ARRIVALS_SQL = f"""
SELECT GUID, ClientDocGUID, HistoryDtm, CreatedWhen,
  date_diff('microsecond', HistoryDtm, CreatedWhen) / 1000000.0 AS lag_seconds
FROM {WINDOW_HISTORY} h WHERE CreatedWhen > {WINDOW_END}
"""

LOST_LAST_SECOND_CHANGES_SQL = """
SELECT CAST(HistoryDtm AS DATE) AS day, count(*) AS n_lost FROM document_history
WHERE HistoryDtm > CAST(HistoryDtm AS DATE) + INTERVAL 86399 SECOND
GROUP BY CAST(HistoryDtm AS DATE)
"""

DUPLICATE_HISTORY_ROWS_SQL = """
SELECT GUID, count(*) AS n_rows, count(DISTINCT version) AS n_versions,
  count(DISTINCT version) = 1 AS exact_only
FROM (SELECT GUID, to_json(struct_pack(ClientGUID, ClientDocGUID, UserGUID, HistoryDtm,
        CreatedWhen, ArcType, DocumentStatusType)) AS version FROM document_history) x
GROUP BY GUID HAVING count(*) > 1
"""

PROVIDER_DAILY_ACTIVITY_SQL = """
SELECT UserGUID, CAST(HistoryDtm AS DATE) AS day, count(*) AS n_changes,
  count(DISTINCT ClientDocGUID) AS n_notes, count(DISTINCT ClientGUID) AS n_patients,
  min(HistoryDtm) AS first_change, max(HistoryDtm) AS last_change
FROM document_history GROUP BY UserGUID, CAST(HistoryDtm AS DATE)
"""

NOTE_STATUS_TRANSITIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM document_history),
o AS (SELECT lag(DocumentStatusType) OVER w AS from_status, DocumentStatusType AS to_status,
        row_number() OVER w AS pos
      FROM d WINDOW w AS (PARTITION BY ClientDocGUID ORDER BY HistoryDtm NULLS FIRST,
        GUID NULLS FIRST, CreatedWhen NULLS FIRST, DocumentStatusType NULLS FIRST))
SELECT from_status, to_status, count(*) AS n FROM o WHERE pos > 1 GROUP BY ALL
"""

EXPIRED_ACCOUNT_CHANGES_SQL = f"""
SELECT * FROM (
  SELECT h.GUID, h.UserGUID, h.ClientDocGUID, h.HistoryDtm,
    CASE WHEN NOT EXISTS (SELECT 1 FROM user_account u WHERE u.GUID = h.UserGUID) THEN 'no_account'
         WHEN (SELECT u.Active FROM user_account u WHERE u.GUID = h.UserGUID) = 0 THEN 'inactive'
         WHEN (SELECT u.ExpiryDtm FROM user_account u WHERE u.GUID = h.UserGUID) <= h.HistoryDtm
           THEN 'expired' END AS issue
  FROM {WINDOW_HISTORY} h) x WHERE issue IS NOT NULL
"""

HISTORY_LOAD_VALIDATION_SQL = """
SELECT GUID, ClientGUID, ClientDocGUID, UserGUID, HistoryDtm, CreatedWhen, ArcType,
  DocumentStatusType, reason IS NULL AS accepted, reason FROM (
  SELECT h.*, CASE
    WHEN d.GUID IS NULL THEN 'orphan_note'
    WHEN d.ClientGUID IS DISTINCT FROM h.ClientGUID THEN 'patient_mismatch'
    WHEN d.ArcType IS DISTINCT FROM h.ArcType THEN 'arc_mismatch'
    WHEN h.DocumentStatusType IS NULL OR h.DocumentStatusType NOT BETWEEN 0 AND 9 THEN 'status_unknown'
    WHEN h.CreatedWhen IS NULL THEN 'created_missing' END AS reason
  FROM document_history h LEFT JOIN client_document d ON d.GUID = h.ClientDocGUID) h
"""

HISTORY_UPSERT_SQL = """
SELECT GUID, ClientGUID, ClientDocGUID, UserGUID, HistoryDtm, CreatedWhen, ArcType,
  DocumentStatusType
FROM (SELECT *, row_number() OVER (PARTITION BY GUID ORDER BY CreatedWhen DESC NULLS LAST,
        HistoryDtm DESC NULLS LAST, DocumentStatusType DESC NULLS LAST, UserGUID DESC NULLS LAST,
        ClientDocGUID DESC NULLS LAST, ClientGUID DESC NULLS LAST, ArcType DESC NULLS LAST) AS rn
      FROM document_history) x
WHERE rn = 1
"""

HISTORY_DAY_PARTITIONING_SQL = """
SELECT *, CAST(HistoryDtm AS DATE) AS day FROM document_history
"""

HISTORY_STATUS_STREAM_SQL = """
SELECT ClientDocGUID, HistoryDtm AS last_change, DocumentStatusType AS status,
""" + STATUS_LABEL.format(c="DocumentStatusType") + """ AS Is_It_Finalized, n_changes
FROM (SELECT *, row_number() OVER (PARTITION BY ClientDocGUID ORDER BY HistoryDtm DESC NULLS LAST,
        CreatedWhen DESC NULLS LAST, GUID DESC NULLS LAST, DocumentStatusType DESC NULLS LAST) AS rn,
        count(DISTINCT GUID) OVER (PARTITION BY ClientDocGUID) AS n_changes
      FROM document_history) x
WHERE rn = 1
"""

DAILY_ACTIVITY_STREAM_SQL = """
SELECT CAST(HistoryDtm AS DATE) AS day, count(*) AS n_rows, count(DISTINCT GUID) AS n_changes,
  count(DISTINCT ClientDocGUID) AS n_notes,
  count(DISTINCT GUID) FILTER (WHERE CreatedWhen >= CAST(HistoryDtm AS DATE) + INTERVAL 1 DAY)
    AS n_late
FROM document_history GROUP BY CAST(HistoryDtm AS DATE)
"""

NOTE_VISIT_KEY_MISMATCH_SQL = """
SELECT * FROM (
  SELECT d.GUID AS DocumentGUID, d.ClientVisitGUID,
    CASE WHEN v.GUID IS NULL THEN 'missing_visit'
         WHEN v.ClientGUID IS DISTINCT FROM d.ClientGUID THEN 'patient'
         WHEN v.ChartGUID IS DISTINCT FROM d.ChartGUID THEN 'chart' END AS issue
  FROM client_document d LEFT JOIN client_visit v ON v.GUID = d.ClientVisitGUID
  WHERE d.ClientVisitGUID IS NOT NULL) x WHERE issue IS NOT NULL
"""

ORPHAN_OBSERVATIONS_SQL = """
SELECT * FROM (
  SELECT o.ObservationGUID, o.OwnerGUID,
    CASE WHEN d.GUID IS NULL THEN 'no_note'
         WHEN d.ClientGUID IS DISTINCT FROM o.ClientGUID THEN 'patient'
         WHEN d.ChartGUID IS DISTINCT FROM o.ChartGUID THEN 'chart' END AS issue
  FROM observation_param o LEFT JOIN client_document d ON d.GUID = o.OwnerGUID) x
WHERE issue IS NOT NULL
"""

INACTIVE_CATEGORY_FALLBACKS_SQL = """
SELECT * FROM (
  SELECT t.GUID AS Document_Name_GUID,
    CASE WHEN t.DocReviewCategoryGUID IS NULL THEN 'no_category'
         WHEN NOT EXISTS (SELECT 1 FROM review_category c WHERE c.GUID = t.DocReviewCategoryGUID)
           THEN 'unknown_category'
         WHEN NOT EXISTS (SELECT 1 FROM review_category c WHERE c.GUID = t.DocReviewCategoryGUID
                          AND c.Active = 1) THEN 'inactive' END AS reason
  FROM care_document_type t) x WHERE reason IS NOT NULL
"""

NOTES_MISSING_DOCUMENT_TYPE_SQL = f"""
SELECT d.GUID AS DocumentGUID, d.PatCareDocGUID, d.DocumentName
FROM client_document d
WHERE d.AuthoredDtm > {LOOKBACK} AND d.IsCanceled = 0 AND d.EntryType IN (1, 4)
  AND NOT EXISTS (SELECT 1 FROM care_document_type t WHERE t.GUID = d.PatCareDocGUID)
  AND EXISTS (SELECT 1 FROM {WINDOW_HISTORY} h WHERE h.ClientDocGUID = d.GUID)
"""

# The reports below read published rows: the daily extract, the day's activity
# and the backfilled extracts, as tables named after their jobs.
EXTRACT_CTE = "WITH x AS (SELECT * FROM daily_note_extract)"

VISITS_READY_FOR_CODING_SQL = f"""
{EXTRACT_CTE}
SELECT HQ_Visit_Number, MRN, count(DISTINCT DocumentGUID) AS n_notes,
  count(DISTINCT DocumentGUID) FILTER (WHERE Is_It_Finalized IN
    ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')) AS n_final,
  count(DISTINCT DocumentGUID) - count(DISTINCT DocumentGUID) FILTER (WHERE Is_It_Finalized IN
    ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')) AS n_open,
  count(DISTINCT DocumentGUID) = count(DISTINCT DocumentGUID) FILTER (WHERE Is_It_Finalized IN
    ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')) AS ready,
  count(DISTINCT DocumentGUID) FILTER (WHERE Attestation_Present = 'Yes') AS n_attested
FROM x GROUP BY HQ_Visit_Number, MRN
"""

DAILY_STATUS_COUNTS_SQL = f"""
{EXTRACT_CTE}
SELECT Division, Is_It_Finalized, count(*) AS n_rows, count(DISTINCT DocumentGUID) AS n_notes
FROM x GROUP BY Division, Is_It_Finalized
"""

RESIDENT_NOTES_WITHOUT_ATTESTATION_SQL = f"""
{EXTRACT_CTE}
SELECT DISTINCT DocumentGUID, HQ_Visit_Number, Authoring_Provider_ID, Attending_ID, Is_It_Finalized
FROM x WHERE Resident_Involvement = 'Yes' AND Attestation_Present = 'No'
  AND Is_It_Finalized IN ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')
"""

NOTES_WITHOUT_SERVICE_SQL = f"""
{EXTRACT_CTE}
SELECT Note_Type, count(DISTINCT DocumentGUID) AS n_notes,
  count(DISTINCT DocumentGUID) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM x x2 WHERE x2.DocumentGUID = x.DocumentGUID
      AND x2.Note_Type IS NOT DISTINCT FROM x.Note_Type AND x2.Service IS NOT NULL)) AS n_missing
FROM x GROUP BY Note_Type
"""

SERVICE_DIVISION_MATRIX_SQL = f"""
{EXTRACT_CTE}
SELECT Service, Division, count(DISTINCT DocumentGUID) AS n_notes FROM x GROUP BY Service, Division
"""

PATIENT_NOTE_ACTIVITY_SQL = f"""
{EXTRACT_CTE}
SELECT MRN, count(DISTINCT DocumentGUID) AS n_notes, count(DISTINCT HQ_Visit_Number) AS n_visits,
  min(Patient_Name) AS patient_name
FROM x GROUP BY MRN
"""

NOTES_WITHOUT_ATTENDING_SIGNER_SQL = f"""
WITH a AS (SELECT * FROM document_activity)
SELECT DocumentGUID, count(*) AS n_rows, min(Attending_ID) AS Attending_ID
FROM a GROUP BY DocumentGUID HAVING count(Division) = 0
"""

ATTENDING_CHANGE = """h.ClientDocGUID = d.GUID AND h.ClientGUID = d.ClientGUID
  AND h.ArcType = d.ArcType AND h.UserGUID IN {attendings}"""

ATTENDING_COSIGN_LATENCY_SQL = f"""
SELECT DocumentGUID, AuthoredDtm, first_attending_change,
  date_diff('microsecond', AuthoredDtm, first_attending_change) / 3600000000.0 AS latency_hours
FROM (SELECT d.GUID AS DocumentGUID, d.AuthoredDtm,
        (SELECT min(h.HistoryDtm) FROM document_history h
         WHERE {ATTENDING_CHANGE.format(attendings=_roster_guids('attending'))}) AS first_attending_change
      FROM client_document d
      WHERE d.AuthoredDtm IS NOT NULL AND d.AuthoredProviderGUID IN {_roster_guids('resident')}) x
WHERE first_attending_change IS NOT NULL
"""

UNSIGNED_RESIDENT_NOTES_SQL = f"""
SELECT d.GUID AS DocumentGUID, d.AuthoredProviderGUID, d.AuthoredDtm,
  CAST(floor(date_diff('microsecond', d.AuthoredDtm, {AS_OF}) / 86400000000.0) AS INTEGER) AS age_days
FROM ({ELIGIBLE_RECENT_NOTES_SQL}) d
WHERE d.AuthoredProviderGUID IN {_roster_guids('resident')}
  AND NOT EXISTS (SELECT 1 FROM document_history h
                  WHERE {ATTENDING_CHANGE.format(attendings=_roster_guids('attending'))}
                    AND h.HistoryDtm <= {AS_OF})
"""

OBSERVATION_COVERAGE_BY_NOTE_TYPE_SQL = f"""
SELECT r.Note_Type, count(*) AS n_notes,
  count(*) FILTER (WHERE a.Attestation_Present = 'Yes') AS n_attested,
  count(s.Service) AS n_service
FROM ({ELIGIBLE_RECENT_NOTES_SQL}) e
JOIN ({NOTE_TYPE_RESOLUTION_SQL}) r ON r.DocumentGUID = e.GUID
LEFT JOIN ({NOTE_ATTESTATION_FLAGS_SQL}) a ON a.DocumentGUID = e.GUID
LEFT JOIN ({NOTE_SERVICE_VALUES_SQL}) s ON s.DocumentGUID = e.GUID
GROUP BY r.Note_Type
"""

NOTE_TYPE_DISTRIBUTION_SQL = f"""
SELECT r.Note_Type, d.EntryType, count(DISTINCT d.GUID) AS n_notes
FROM client_document d JOIN ({NOTE_TYPE_RESOLUTION_SQL}) r ON r.DocumentGUID = d.GUID
WHERE EXISTS (SELECT 1 FROM {WINDOW_HISTORY} h WHERE h.ClientDocGUID = d.GUID)
GROUP BY r.Note_Type, d.EntryType
"""

UNMATCHED_HISTORY_ROWS_SQL = f"""
SELECT reason, count(*) AS n_rows FROM (
  SELECT CASE
    WHEN d.GUID IS NULL THEN 'no_note'
    WHEN d.ClientGUID IS DISTINCT FROM h.ClientGUID OR d.ArcType IS DISTINCT FROM h.ArcType
      THEN 'key_mismatch'
    WHEN d.GUID NOT IN (SELECT GUID FROM ({ELIGIBLE_RECENT_NOTES_SQL}) e) THEN 'note_ineligible'
    WHEN NOT EXISTS (SELECT 1 FROM ({VISIT_NOTE_MATCH_SQL}) m
                     JOIN ({OPEN_OR_RECENT_VISITS_SQL}) v ON v.GUID = m.VisitGUID
                     WHERE m.DocumentGUID = d.GUID) THEN 'no_visit'
    WHEN d.AuthoredProviderGUID NOT IN (SELECT GUID FROM ({PROVIDER_ROSTER_SQL}) r)
      OR d.AuthoredProviderGUID IS NULL THEN 'author_off_roster'
    WHEN NOT EXISTS (SELECT 1 FROM care_document_type t WHERE t.GUID = d.PatCareDocGUID)
      THEN 'no_document_type'
    ELSE 'used' END AS reason
  FROM {WINDOW_HISTORY} h LEFT JOIN client_document d ON d.GUID = h.ClientDocGUID) x
GROUP BY reason
"""


def roster_sql(as_of: str) -> str:
    """The roster at run instant ``as_of`` (a SQL timestamp literal)."""
    return f"""
SELECT DISTINCT p.GUID, p.DisplayName, i.IDCode, u.OccupationCode,
  coalesce((SELECT min(g.GroupDescription) FROM group_membership g
            WHERE g.UserGUID = p.GUID AND g.GroupDescription IS NOT NULL
              AND lower(rtrim(g.GroupDescription)) <> 'affiliated physicians group'
              AND (g.ExpiryDtm IS NULL OR g.ExpiryDtm > {as_of})), {SENTINEL}) AS Division
FROM care_provider p, provider_ident i, user_account u
WHERE i.ProviderGUID = p.GUID AND u.GUID = p.GUID
  AND p.Active = 1 AND i.Active = 1 AND u.Active = 1
  AND lower(rtrim(i.ProviderIDTypeCode)) = 'primary id'
  AND i.IDCode IS NOT NULL AND NOT starts_with(lower(rtrim(i.IDCode)), 'outref')
  AND lower(rtrim(u.OccupationCode)) IN ('clinical psychologist', 'physician',
      'physician assistant', 'licensed clinical social worker', 'nurse practitioner',
      'attending', 'resident')
  AND (u.ExpiryDtm IS NULL OR (u.ExpiryDtm > {as_of} - INTERVAL 1 DAY
       AND u.ExpiryDtm > CAST(CAST({as_of} AS DATE) - INTERVAL 1 DAY AS TIMESTAMP)))
"""


ROSTER_CHANGE_LOG_SQL = f"""
WITH a AS ({roster_sql("TIMESTAMP '2026-02-01 06:00:00'")}),
     b AS ({roster_sql(AS_OF)})
SELECT coalesce(a.GUID, b.GUID) AS GUID, coalesce(a.DisplayName, b.DisplayName) AS DisplayName,
  coalesce(a.IDCode, b.IDCode) AS IDCode, coalesce(a.OccupationCode, b.OccupationCode) AS OccupationCode,
  coalesce(a.Division, b.Division) AS Division,
  a.GUID IS NOT NULL AS in_a, b.GUID IS NOT NULL AS in_b,
  CASE WHEN a.GUID IS NOT NULL AND b.GUID IS NOT NULL THEN 'kept'
       WHEN b.GUID IS NOT NULL THEN 'added' ELSE 'removed' END AS change
FROM a FULL OUTER JOIN b ON a.GUID IS NOT DISTINCT FROM b.GUID
  AND a.DisplayName IS NOT DISTINCT FROM b.DisplayName AND a.IDCode IS NOT DISTINCT FROM b.IDCode
  AND a.OccupationCode IS NOT DISTINCT FROM b.OccupationCode
  AND a.Division IS NOT DISTINCT FROM b.Division
"""

# The extract of every day of a range: the run parameters of each day come
# from the ``days`` relation (run at 06:00 on the following day).
DIVISION_DAILY_VOLUME_SQL = f"""
WITH x AS (SELECT * FROM extract_backfill_range)
SELECT run_day, Division, count(DISTINCT DocumentGUID) AS n_notes,
  count(DISTINCT DocumentGUID) FILTER (WHERE Resident_Involvement = 'Yes') AS n_resident,
  count(DISTINCT DocumentGUID) FILTER (WHERE Attestation_Present = 'Yes') AS n_attested,
  CAST(count(DISTINCT DocumentGUID) FILTER (WHERE Resident_Involvement = 'Yes') AS DOUBLE)
    / count(DISTINCT DocumentGUID) AS resident_share
FROM x GROUP BY run_day, Division
"""

ATTENDING_DAILY_WORKLOAD_SQL = f"""
WITH x AS (SELECT * FROM extract_backfill_range)
SELECT run_day, Attending_ID, Attending, count(DISTINCT DocumentGUID) AS n_notes,
  count(DISTINCT DocumentGUID) FILTER (WHERE Is_It_Finalized = 'Final') AS n_final,
  count(DISTINCT DocumentGUID) FILTER (WHERE Resident_Involvement = 'Yes') AS n_resident
FROM x GROUP BY run_day, Attending_ID, Attending
"""

EXTRACT_DAY_OVER_DAY_CHANGES_SQL = f"""
WITH x AS (SELECT * FROM extract_backfill_range WHERE run_day >= DATE '2026-02-28'),
s AS (SELECT DocumentGUID, run_day, string_agg(DISTINCT Is_It_Finalized, '|' ORDER BY Is_It_Finalized) AS labels
      FROM x GROUP BY DocumentGUID, run_day),
b AS (SELECT * FROM s WHERE run_day = DATE '2026-02-28'),
a AS (SELECT * FROM s WHERE run_day = DATE '2026-03-01')
SELECT coalesce(b.DocumentGUID, a.DocumentGUID) AS DocumentGUID,
  CASE WHEN b.DocumentGUID IS NULL THEN 'new' WHEN a.DocumentGUID IS NULL THEN 'gone'
       WHEN b.labels <> a.labels THEN 'changed' ELSE 'same' END AS change,
  b.labels AS labels_before, a.labels AS labels_after
FROM b FULL OUTER JOIN a ON a.DocumentGUID = b.DocumentGUID
"""

RESIDENT_COSIGN_SLA_SQL = f"""
WITH n AS (
  SELECT d.GUID, d.AuthoredDtm,
    (SELECT min(h.HistoryDtm) FROM document_history h
     WHERE {ATTENDING_CHANGE.format(attendings=_roster_guids('attending'))}) AS first_change,
    coalesce((SELECT min(g.GroupDescription) FROM group_membership g
              WHERE g.UserGUID = d.AuthoredProviderGUID AND {DIVISION_GROUP}), {SENTINEL}) AS Division
  FROM client_document d
  WHERE d.AuthoredDtm IS NOT NULL AND d.AuthoredProviderGUID IN {_roster_guids('resident')})
SELECT Division, CAST(date_trunc('week', AuthoredDtm) AS DATE) AS week_start, count(*) AS n_notes,
  count(*) FILTER (WHERE date_diff('microsecond', AuthoredDtm, first_change) <= 24 * 3600000000.0) AS n_within_24h,
  count(*) FILTER (WHERE date_diff('microsecond', AuthoredDtm, first_change) <= 48 * 3600000000.0) AS n_within_48h,
  count(*) FILTER (WHERE date_diff('microsecond', AuthoredDtm, first_change) <= 72 * 3600000000.0) AS n_within_72h,
  count(*) FILTER (WHERE first_change IS NULL) AS n_never
FROM n GROUP BY ALL
"""

READY_VISITS_TREND_SQL = f"""
WITH x AS (SELECT * FROM extract_backfill_range),
v AS (SELECT run_day, HQ_Visit_Number, MRN, count(DISTINCT DocumentGUID) AS n_notes,
        count(DISTINCT DocumentGUID) FILTER (WHERE Is_It_Finalized IN
          ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')) AS n_final
      FROM x GROUP BY run_day, HQ_Visit_Number, MRN)
SELECT run_day, count(*) AS n_visits, count(*) FILTER (WHERE n_notes = n_final) AS n_ready
FROM v GROUP BY run_day
"""

ATTENDING_SIGNER_FALLBACK_TREND_SQL = f"""
WITH x AS (SELECT * FROM extract_backfill_range)
SELECT run_day, Note_Type, count(*) AS n_rows, count(*) FILTER (WHERE Division IS NULL) AS n_fallback_rows,
  count(DISTINCT DocumentGUID) AS n_notes,
  count(DISTINCT DocumentGUID) FILTER (WHERE Division IS NULL) AS n_fallback_notes
FROM x GROUP BY run_day, Note_Type
"""

_FINISHED = "Is_It_Finalized IN ('Final', 'Complete', 'Final,Appended', 'Complete,Appended')"

CODING_DATABASE_LOAD_SQL = """
SELECT x.*, n.first_run_day, n.n_days
FROM extract_backfill_range x
JOIN (SELECT DocumentGUID, min(run_day) AS first_run_day, max(run_day) AS last_run_day, count(DISTINCT run_day) AS n_days
      FROM extract_backfill_range GROUP BY DocumentGUID) n
  ON x.DocumentGUID = n.DocumentGUID AND x.run_day = n.last_run_day
"""

# Notes of discharged visits without a coding, each with its state.
_WAITING = f"""
waiting AS (
  SELECT v.GUID AS VisitGUID, v.VisitIDCode, v.IDCode, v.DischargeDtm, d.GUID AS DocumentGUID, d.AuthoredProviderGUID,
    CAST(floor(date_diff('microsecond', v.DischargeDtm, TIMESTAMP '2026-03-02 06:00:00') / 86400000000.0) AS INT) AS days_waiting,
    NOT bool_or({_FINISHED}) AS open,
    bool_or(Resident_Involvement = 'Yes') AND NOT bool_or(Attestation_Present = 'Yes') AS unattested
  FROM ({CODING_DATABASE_LOAD_SQL}) x
  JOIN client_document d ON d.GUID = x.DocumentGUID
  JOIN client_visit v ON v.GUID = d.ClientVisitGUID
  WHERE v.DischargeDtm <= TIMESTAMP '2026-03-02 06:00:00' AND NOT EXISTS (
    SELECT 1 FROM coding_event e WHERE e.ClientVisitGUID = v.GUID AND e.CodedDtm <= TIMESTAMP '2026-03-02 06:00:00')
  GROUP BY ALL)
"""

UNCODED_VISIT_WORKLIST_SQL = f"""
WITH {_WAITING}
SELECT VisitGUID, VisitIDCode, IDCode, DischargeDtm, days_waiting, count(*), count(*) FILTER (WHERE open),
  NOT bool_or(open), count(*) FILTER (WHERE unattested)
FROM waiting GROUP BY ALL
"""

AUTHORS_BLOCKING_CODING_SQL = f"""
WITH {_WAITING}
SELECT AuthoredProviderGUID, count(*), count(DISTINCT VisitGUID),
  count(DISTINCT VisitGUID) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM waiting o WHERE o.open AND o.VisitGUID = w.VisitGUID AND o.AuthoredProviderGUID <> w.AuthoredProviderGUID)),
  max(days_waiting)
FROM waiting w WHERE open GROUP BY AuthoredProviderGUID
"""

CODING_WAIT_TIMES_SQL = f"""
WITH notes AS (
  SELECT d.ClientVisitGUID AS VisitGUID, x.run_day, x.DocumentGUID, bool_or({_FINISHED}) AS finished
  FROM extract_backfill_range x JOIN client_document d ON d.GUID = x.DocumentGUID GROUP BY ALL),
ready AS (
  SELECT VisitGUID, min(run_day) + INTERVAL 30 HOUR AS ready_at
  FROM (SELECT VisitGUID, run_day FROM notes GROUP BY ALL HAVING bool_and(finished)) GROUP BY VisitGUID),
waits AS (
  SELECT r.*, (SELECT min(CodedDtm) FROM coding_event e WHERE e.ClientVisitGUID = r.VisitGUID AND CodedDtm >= ready_at) AS coded_at,
    EXISTS (SELECT 1 FROM coding_event e WHERE e.ClientVisitGUID = r.VisitGUID AND CodedDtm < ready_at) AS coded_before
  FROM ready r)
SELECT VisitGUID, ready_at, coded_at, date_diff('microsecond', ready_at, coded_at) / 3600000000.0, coded_before FROM waits
"""

REOPENED_NOTES_SQL = f"""
WITH current AS (
  SELECT * FROM ({HISTORY_UPSERT_SQL})
), states AS (
  SELECT ClientDocGUID, HistoryDtm, GUID, UserGUID, DocumentStatusType IN (2, 3, 6, 7) AS finished
  FROM current WHERE DocumentStatusType IN (1, 2, 3, 5, 6, 7, 9)
), turns AS (
  SELECT *, lag(finished) OVER w AS before,
    min(CASE WHEN finished THEN HistoryDtm END) OVER (PARTITION BY ClientDocGUID ORDER BY HistoryDtm, GUID ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed_at,
    last_value(finished) OVER (PARTITION BY ClientDocGUID ORDER BY HistoryDtm, GUID ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS ends_finished
  FROM states WINDOW w AS (PARTITION BY ClientDocGUID ORDER BY HistoryDtm, GUID)
), reopenings AS (
  SELECT *, row_number() OVER (PARTITION BY ClientDocGUID ORDER BY HistoryDtm DESC, GUID DESC) AS latest
  FROM turns WHERE before AND NOT finished
)
SELECT ClientDocGUID, (SELECT min(ClientVisitGUID) FROM client_document d WHERE d.GUID = ClientDocGUID),
  count(*), max(HistoryDtm), max(CASE WHEN latest = 1 THEN UserGUID END),
  sum(coalesce(date_diff('microsecond', HistoryDtm, closed_at), 0)) / 3.6e9, NOT bool_and(ends_finished)
FROM reopenings GROUP BY ClientDocGUID
"""

TIME_UNTIL_FINAL_SQL = f"""
WITH notes AS (
  SELECT n.*, (
    SELECT min(h.HistoryDtm) FROM document_history h
    WHERE h.ClientDocGUID = n.GUID AND h.ClientGUID = n.ClientGUID AND h.ArcType = n.ArcType
      AND h.DocumentStatusType IN (2, 3, 6, 7) AND h.HistoryDtm BETWEEN n.AuthoredDtm AND TIMESTAMP '2026-03-02 06:00:00'
  ) AS final_at
  FROM ({ELIGIBLE_RECENT_NOTES_SQL}) n
  WHERE AuthoredDtm BETWEEN TIMESTAMP '2026-01-01' AND TIMESTAMP '2026-03-02 06:00:00'
), durations AS (
  SELECT (SELECT min(Division) FROM ({USER_DIVISIONS_SQL}) u WHERE u.GUID = AuthoredProviderGUID) AS Division,
    CAST(date_diff('microsecond', AuthoredDtm, coalesce(final_at, TIMESTAMP '2026-03-02 06:00:00')) // 3600000000 AS INT) AS hours,
    final_at IS NOT NULL AS final
  FROM notes
), steps AS (
  SELECT Division, hours, sum(count(*)) OVER (PARTITION BY Division ORDER BY hours DESC) AS n_at_risk, count(*) FILTER (final) AS n_final
  FROM durations GROUP BY Division, hours
)
SELECT Division, hours, n_at_risk, n_final, product(1 - n_final / n_at_risk) OVER (PARTITION BY Division ORDER BY hours)
FROM steps WHERE n_final > 0
"""

_SESSION_CHANGES = f"""
  SELECT *, max(start) OVER (PARTITION BY UserGUID ORDER BY HistoryDtm) AS session_start
  FROM (
    SELECT *, CASE WHEN coalesce(HistoryDtm - lag(HistoryDtm) OVER (PARTITION BY UserGUID ORDER BY HistoryDtm) > INTERVAL 30 MINUTE, true) THEN HistoryDtm END AS start
    FROM ({HISTORY_UPSERT_SQL})
  )
"""

EDITING_SESSIONS_SQL = f"""
SELECT UserGUID, session_start, max(HistoryDtm), count(*), count(DISTINCT ClientDocGUID), count(DISTINCT ClientGUID)
FROM ({_SESSION_CHANGES}) GROUP BY UserGUID, session_start
"""

CONCURRENT_NOTE_EDITING_SQL = f"""
WITH holds AS (
  SELECT ClientDocGUID, UserGUID, min(HistoryDtm) AS first, max(HistoryDtm) AS last
  FROM ({_SESSION_CHANGES}) GROUP BY ClientDocGUID, UserGUID, session_start
)
SELECT a.ClientDocGUID, a.UserGUID, b.UserGUID, greatest(a.first, b.first), least(a.last, b.last)
FROM holds a JOIN holds b ON a.ClientDocGUID = b.ClientDocGUID AND a.UserGUID < b.UserGUID AND a.first <= b.last AND b.first <= a.last
"""
