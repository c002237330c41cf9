"""Applicant identity verification and PII masking."""
