"""Registry of the jobs available from the command line, keyed by name."""

from priceproof.plans import (
    any_layout,
    book_changes,
    bundles,
    catalog,
    documents,
    extraction,
    learning,
    listings,
    mail,
    matching,
    model_runs,
    pages,
    price_book,
    replies,
    status,
    worklist,
)
from priceproof.streaming import captures as capture_streams
from priceproof.streaming import mail as mail_streams
from priceproof.streaming import prices as price_streams

JOBS = {
    job.__name__: job
    for job in (
        status.status_report,
        status.approx_price_gap_quantiles,
        status.status_backfill,
        status.status_changes,
        status.source_scorecard,
        status.upsert_stored_prices,
        extraction.status_check_run,
        extraction.extract_feed_prices,
        extraction.report_page_prices,
        extraction.table_page_prices,
        extraction.code_page_prices,
        extraction.category_page_prices,
        extraction.csv_page_prices,
        extraction.download_prices,
        extraction.mail_prices,
        extraction.mail_file_prices,
        extraction.mail_pdf_prices,
        extraction.workbook_prices,
        extraction.extraction_gaps,
        extraction.stored_price_audit,
        extraction.model_rule_agreement,
        price_book.tolerant_status_check,
        any_layout.any_layout_status_check,
        price_book.price_book,
        price_book.series_price_history,
        price_book.misspelt_spec_prices,
        book_changes.price_book_changes,
        catalog.load_watchlist,
        catalog.load_index_metadata,
        catalog.latest_scrape_spec,
        catalog.build_catalog,
        catalog.coverage_audit,
        catalog.linked_series_groups,
        worklist.route_sources,
        worklist.build_worklist,
        worklist.work_units,
        worklist.remaining_work,
        worklist.assign_categories,
        worklist.assign_files,
        worklist.categorize_by_rules,
        worklist.categorize_by_places,
        worklist.match_files_by_name,
        model_runs.extraction_requests,
        model_runs.assignment_requests,
        model_runs.run_extractor,
        model_runs.model_element_location,
        model_runs.model_price_extraction,
        model_runs.model_status_check,
        replies.validate_replies,
        replies.reply_completeness,
        replies.rank_locators,
        replies.check_locators,
        replies.route_step_elements,
        listings.parse_dates,
        listings.infer_report_dates,
        listings.normalize_price_rows,
        listings.latest_listing_prices,
        listings.approx_listing_counts,
        listings.price_revisions,
        listings.flat_price_streaks,
        listings.publication_gaps,
        pages.page_text_lines,
        pages.clean_pages,
        pages.html_table_cells,
        pages.named_table_records,
        pages.table_listings,
        pages.spanned_table_listings,
        pages.trim_table_rows,
        pages.locator_markup,
        pages.chunk_pages,
        pages.table_chunks,
        pages.latest_report_links,
        pages.page_changes,
        pages.table_layout_drift,
        pages.cleaning_savings,
        documents.classify_downloads,
        documents.load_documents,
        documents.workbook_cells,
        documents.workbook_dates,
        documents.workbook_listings,
        documents.aligned_text_listings,
        documents.pdf_sections,
        documents.refresh_downloads,
        mail.parse_mail,
        mail.latest_mail,
        mail.save_attachments,
        mail.trim_sheets,
        mail.mail_codes,
        mail.read_pdf_attachments,
        matching.match_specs_closest,
        matching.match_table_first,
        matching.confusable_listings,
        matching.approx_spec_candidates,
        learning.learn_categories,
        learning.learn_spec_matcher,
        price_streams.stream_latest_prices,
        price_streams.stream_daily_arrivals,
        price_streams.stream_reply_status,
        mail_streams.stream_mail_attachments,
        capture_streams.stream_page_prices,
        capture_streams.stream_capture_replies,
        capture_streams.stream_crawl_sessions,
        bundles.bundle_components,
        bundles.bundle_prices,
        bundles.bundle_alerts,
    )
}
