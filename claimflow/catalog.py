"""Catalog of runnable jobs by name.

Every job takes ``(spark, tables_dir)`` and returns a DataFrame; ``tables_dir``
is a folder holding the source tables as ``<name>.parquet``.  Run one from the
command line with ``python -m claimflow <job> <tables_dir>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from claimflow.plans import (
    arrival_signals,
    case_file,
    claims_view,
    customer_identity,
    deidentified,
    development,
    enrichment,
    enrichment_refresh,
    erasure,
    exports,
    fraud_backtest,
    fraud_model,
    fraud_proximity,
    fraud_rings,
    investigations,
    landed_enrichment,
    landing_jobs,
    quarantine_replay,
    reports,
    vendor_fraud,
    windowed,
)
from claimflow.streaming import case_alerts, claims_stream, landing_stream

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "claims_enrichment_job": enrichment.claims_enrichment_job,
    "claims_view": claims_view.claims_view,
    "colocation_flag": claims_view.colocation_flag,
    "colocation_rate": claims_view.colocation_rate,
    "colocation_rate_by_agent": claims_view.colocation_rate_by_agent,
    "authority_repair": claims_view.authority_repair,
    "premium_repricing": claims_view.premium_repricing,
    "discount_eligibility": claims_view.discount_eligibility,
    "suspicious_claims": claims_view.suspicious_claims,
    "claim_deviation": windowed.claim_deviation,
    "claim_velocity": windowed.claim_velocity,
    "centered_range_count": windowed.centered_range_count,
    "trailing_premium_average_20d": windowed.trailing_premium_average_20d,
    "agent_trailing_claim_amount": windowed.agent_trailing_claim_amount,
    "agent_claim_velocity": windowed.agent_claim_velocity,
    "repeat_claimants_30d": windowed.repeat_claimants_30d,
    "authority_value_counts": reports.authority_value_counts,
    "insurance_type_value_counts": reports.insurance_type_value_counts,
    "insurance_type_normalized_counts": reports.insurance_type_normalized_counts,
    "column_null_profile": reports.column_null_profile,
    "duplicate_delivery_report": reports.duplicate_delivery_report,
    "late_arrival_report": reports.late_arrival_report,
    "claim_status_transitions": reports.claim_status_transitions,
    "agent_current_version": reports.agent_current_version,
    "vendor_current_version": reports.vendor_current_version,
    "agent_address_history": reports.agent_address_history,
    "agent_record_quality": reports.agent_record_quality,
    "claims_as_of_snapshot": reports.claims_as_of_snapshot,
    "unmatched_agent_claims": reports.unmatched_agent_claims,
    "unmatched_vendor_claims": reports.unmatched_vendor_claims,
    "agent_claim_summary": reports.agent_claim_summary,
    "vendor_claim_summary": reports.vendor_claim_summary,
    "customer_claim_history": reports.customer_claim_history,
    "daily_claims_by_type": reports.daily_claims_by_type,
    "monthly_loss_ratio_by_type": reports.monthly_loss_ratio_by_type,
    "premium_impact_by_type": reports.premium_impact_by_type,
    "vendor_monthly_spend": reports.vendor_monthly_spend,
    "claims_by_state_and_hour": reports.claims_by_state_and_hour,
    "discount_eligible_customers": reports.discount_eligible_customers,
    "suspicious_agents": reports.suspicious_agents,
    "top_agents_by_approved_amount": reports.top_agents_by_approved_amount,
    "top_vendors_per_state": reports.top_vendors_per_state,
    "agent_vendor_pair_concentration": reports.agent_vendor_pair_concentration,
    "distinct_customers_per_agent_approx": reports.distinct_customers_per_agent_approx,
    "claim_amount_quantiles_by_type": reports.claim_amount_quantiles_by_type,
    "rule_precision_recall": investigations.rule_precision_recall,
    "agent_fraud_rate": investigations.agent_fraud_rate,
    "investigation_outcome_by_rule": investigations.investigation_outcome_by_rule,
    "investigation_turnaround": investigations.investigation_turnaround,
    "landing_csv_ingest": landing_jobs.landing_csv_ingest,
    "landing_archive_ingest": landing_jobs.landing_archive_ingest,
    "landing_directory_listing": landing_jobs.landing_directory_listing,
    "archive_member_inventory": landing_jobs.archive_member_inventory,
    "landing_quarantine_summary": landing_jobs.landing_quarantine_summary,
    "incremental_landing_ingest": landing_jobs.incremental_landing_ingest,
    "landing_claims_merge": landing_jobs.landing_claims_merge,
    "current_claims_upsert": landing_jobs.current_claims_upsert,
    "claims_csv_export": exports.claims_csv_export,
    "claims_partitioned_write": exports.claims_partitioned_write,
    "csv_inferred_scan": exports.csv_inferred_scan,
    "enrichment_incremental_refresh": enrichment_refresh.enrichment_incremental_refresh,
    "streaming_claim_dedup": claims_stream.streaming_claim_dedup,
    "streaming_daily_type_counts": claims_stream.streaming_daily_type_counts,
    "streaming_suspicious_alerts": claims_stream.streaming_suspicious_alerts,
    "streaming_current_claims_upsert": claims_stream.streaming_current_claims_upsert,
    "streaming_late_claims_watermark": claims_stream.streaming_late_claims_watermark,
    "streaming_enrichment_job": claims_stream.streaming_enrichment_job,
    "streaming_landing_ingest": landing_stream.streaming_landing_ingest,
    "fraud_ring_components": fraud_rings.fraud_ring_components,
    "fraud_model_training": fraud_model.fraud_model_training,
    "fraud_score_batch": fraud_model.fraud_score_batch,
    "claim_amount_anomaly_clusters": fraud_model.claim_amount_anomaly_clusters,
    "deviation_summary_by_type_month": windowed.deviation_summary_by_type_month,
    "validated_column_rename": reports.validated_column_rename,
    "vendor_fraud_rate": vendor_fraud.vendor_fraud_rate,
    "agent_deviation_rate": windowed.agent_deviation_rate,
    "fraud_score_deciles": fraud_model.fraud_score_deciles,
    "streaming_open_case_approvals": case_alerts.streaming_open_case_approvals,
    "investigation_case_file": case_file.investigation_case_file,
    "claim_development_triangle": development.claim_development_triangle,
    "enriched_claims_changes": enrichment_refresh.enriched_claims_changes,
    "claims_deidentified_share": deidentified.claims_deidentified_share,
    "landing_quarantine_replay": quarantine_replay.landing_quarantine_replay,
    "landing_to_enriched_job": landed_enrichment.landing_to_enriched_job,
    "claim_signals_at_arrival": arrival_signals.claim_signals_at_arrival,
    "customer_identity_resolution": customer_identity.customer_identity_resolution,
    "fraud_model_backtest": fraud_backtest.fraud_model_backtest,
    "fraud_proximity_scores": fraud_proximity.fraud_proximity_scores,
    "expired_customer_erasure": erasure.expired_customer_erasure,
}
