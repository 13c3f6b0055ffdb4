"""Command line: run a job over a folder of corpus tables.

    spark-submit --py-files cellsmith.zip -m cellsmith <job> <tables> <out_dir>
    spark-submit --py-files cellsmith.zip -m cellsmith report <name> <tables> <out_dir>

``import-datasets``, ``import-extracts`` and ``import-labels`` fill the tables from
delivered files: the first argument is then the delivery (a folder with dataset files
and their list ``datasets.tsv``, a folder of column extracts, or a label sheet) and the
second the folder of tables. They return 1 when an extract can't be read; unreadable
dataset files are noted in the table ``run_log``.

``profile-delivery`` and ``type-delivery`` go from the same deliveries straight to results, without
tables; ``type-delivery`` finds its label sheet ``labels.csv`` and the table ``vocabulary.parquet``
beside the extracts.

Jobs that write files (``profile-corpus``, ``resume``, ``yearly-reports``,
``zip-reports``, ``labelling-sheet``, ``semantic-results``, ``quarantine``, ``load-datasets``)
write below ``out_dir``; ``report`` writes any report as Parquet.
"""

from __future__ import annotations

import sys


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    from cellsmith.plans import catalog, complaints, delivery, loading, semantic
    from cellsmith.plans.registry import REPORTS
    from cellsmith.session import build_session
    from cellsmith.sources.tables import read_table

    job = argv[0]
    if job == "report":
        if len(argv) != 4 or argv[1] not in REPORTS:
            print(__doc__)
            return 2
        name, folder, out = argv[1], argv[2], argv[3]
        REPORTS[name](build_session(), folder).write.mode("overwrite").parquet(out)
        return 0
    folder, out = argv[1], argv[2]
    spark = build_session()
    if job == "import-datasets":
        delivery.import_dataset_files(spark, f"{folder}/datasets.tsv", folder, out)
    elif job == "import-extracts":
        return int(bool(delivery.import_extract_files(spark, folder, out)))
    elif job == "import-labels":
        delivery.import_labels(spark, folder, out)
    elif job == "profile-delivery":
        delivery.profile_delivery(spark, f"{folder}/datasets.tsv", folder, out).write.mode("overwrite").parquet(f"{out}/profiles")
    elif job == "type-delivery":
        delivery.type_delivery(spark, folder, f"{folder}/labels.csv", read_table(spark, folder, "vocabulary"), out)
    elif job == "profile-corpus":
        catalog.run_profile_corpus(spark, folder, out)
    elif job == "resume":
        catalog.run_resume_job(spark, folder, f"{out}/profiles", f"{out}/runs")
    elif job == "yearly-reports":
        complaints.write_yearly_reports(complaints.complaint_top5_by_borough_year(spark, folder), out)
    elif job == "zip-reports":
        complaints.write_yearly_reports(complaints.complaint_top3_by_zip_year(spark, folder), out)
    elif job == "labelling-sheet":
        semantic.write_labelling_sheet(semantic.labelling_sheet(spark, folder), out)
    elif job == "semantic-results":
        semantic.write_semantic_results(semantic.semantic_typing(spark, folder), out)
    elif job == "load-datasets":
        loading.load_datasets(spark, folder, out)
    elif job == "quarantine":
        complaints.write_quarantine(spark, folder, out)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
